-- Attach and detach durations per action.
WITH d AS (
  SELECT action, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT run_id, action, line_no, line FROM redeploy_log)
), n AS (
  SELECT action, TRY_CAST(t AS BIGINT) / 1e6 AS ms FROM d WHERE regexp_full_match(t, '[+-]?[0-9]+')
)
SELECT action, count(*) AS n, min(ms) AS min_ms, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS median_ms,
       max(ms) AS max_ms
FROM n GROUP BY action
