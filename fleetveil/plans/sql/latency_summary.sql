-- Per-run stage latency summary in ms.
WITH t AS (
  SELECT run_id, stream, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS p
  FROM (SELECT DISTINCT run_id, stream, line_no, line FROM timer_log)
), v AS (
  SELECT run_id, stream, line_no, list_transform(p, lambda x: TRY_CAST(x AS BIGINT)) AS s
  FROM t
  WHERE len(p) = CASE stream WHEN 'gps' THEN 5 WHEN 'img' THEN 4 ELSE -1 END
    AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
    AND list_bool_and(list_transform(range(2, len(p) + 1), lambda i: TRY_CAST(p[i] AS BIGINT) >= TRY_CAST(p[i - 1] AS BIGINT)))
), stages AS (
  SELECT run_id, stream, line_no, 0 AS stage, s[len(s)] - s[1] AS duration_ns FROM v
  UNION ALL
  SELECT run_id, stream, line_no, CAST(i AS INTEGER), s[i + 1] - s[i] FROM v, range(1, 5) r(i) WHERE i < len(s)
)
SELECT run_id, stream, CAST(stage AS INTEGER) AS stage, count(*) AS n, min(duration_ns / 1e6) AS min_ms,
       avg(duration_ns / 1e6) AS avg_ms, quantile_cont(duration_ns / 1e6, 0.5) AS p50_ms,
       quantile_cont(duration_ns / 1e6, 0.95) AS p95_ms, max(duration_ns / 1e6) AS max_ms
FROM stages GROUP BY run_id, stream, stage
