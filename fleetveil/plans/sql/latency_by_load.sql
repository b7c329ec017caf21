-- Latency in ms by the number of records that started within the second before.
WITH t AS (
  SELECT run_id, stream, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS p
  FROM (SELECT DISTINCT run_id, stream, line_no, line FROM timer_log)
), v AS (
  SELECT run_id, stream, line_no, list_transform(p, lambda x: TRY_CAST(x AS BIGINT)) AS s
  FROM t
  WHERE len(p) = CASE stream WHEN 'gps' THEN 5 WHEN 'img' THEN 4 ELSE -1 END
    AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
    AND list_bool_and(list_transform(range(2, len(p) + 1), lambda i: TRY_CAST(p[i] AS BIGINT) >= TRY_CAST(p[i - 1] AS BIGINT)))
), loads AS (
  SELECT stream, (s[len(s)] - s[1]) / 1e6 AS ms, count(*) OVER (
    PARTITION BY run_id, stream ORDER BY s[1]
    RANGE BETWEEN 999999999 PRECEDING AND CURRENT ROW) AS load
  FROM v
)
SELECT stream, load, count(*) AS n, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms
FROM loads GROUP BY stream, load
