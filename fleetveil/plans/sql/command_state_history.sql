-- State after every accepted command.
WITH cd AS (
  SELECT vehicle_id, seq, any_value(cmd_ts) AS cmd_ts, any_value(msg_ts) AS msg_ts,
         any_value(line) AS line
  FROM user_commands GROUP BY vehicle_id, seq
), cf AS (
  SELECT *, string_split(line, ',') AS fs,
         starts_with(line, 'change') AS is_change, starts_with(line, 'situation') AS is_sit
  FROM cd
), ct AS (
  SELECT *,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN NOT is_change AND NOT is_sit THEN 'unknown_verb'
         WHEN is_change AND NOT coalesce(len(fs) >= 4 AND regexp_full_match(fs[2], '-?[0-9]+')
              AND regexp_full_match(fs[3], '-?[0-9]+') AND regexp_full_match(fs[4], '-?[0-9]+'), false)
           THEN 'bad_fields'
         WHEN is_sit AND len(fs) < 2 THEN 'bad_fields'
         WHEN is_sit AND fs[2] NOT IN ('speed', 'camera') THEN 'unknown_target'
    END AS r0,
    CASE WHEN is_change THEN TRY_CAST(fs[2] AS INTEGER) END AS l0,
    CASE WHEN is_change THEN TRY_CAST(fs[3] AS INTEGER) END AS i0,
    CASE WHEN is_change THEN TRY_CAST(fs[4] AS INTEGER) END AS s0
  FROM cf
), known AS (
  SELECT DISTINCT kind, CAST(policy_id AS INTEGER) AS policy_id FROM technique_catalog
), cr AS (
  SELECT ct.*,
    (SELECT count(*) FROM known WHERE kind = 'LOCATION' AND policy_id = ct.l0) > 0 AS lk,
    (SELECT count(*) FROM known WHERE kind = 'IMAGE' AND policy_id = ct.i0) > 0 AS ik,
    (SELECT count(*) FROM known WHERE kind = 'SPEED' AND policy_id = ct.s0) > 0 AS sk
  FROM ct
), resolved AS (
  SELECT vehicle_id, seq, cmd_ts, msg_ts, line,
    CASE WHEN r0 IS NULL AND is_change AND NOT (lk AND ik AND sk) THEN 'unknown_id' ELSE r0 END AS reason,
    CASE WHEN is_change THEN 'change' WHEN is_sit THEN 'situation' END AS verb,
    CASE WHEN lk THEN l0 END AS location_id, CASE WHEN ik THEN i0 END AS image_id,
    CASE WHEN sk THEN s0 END AS speed_id,
    CASE WHEN is_sit THEN fs[2] END AS target
  FROM cr
), parsed AS (
  SELECT vehicle_id, seq, cmd_ts, msg_ts, verb, location_id, image_id, speed_id, target
  FROM resolved WHERE reason IS NULL OR reason = 'unknown_id'
), history AS (
  SELECT vehicle_id, seq, cmd_ts,
    coalesce(last_value(location_id IGNORE NULLS) OVER w, 0) AS location_id,
    coalesce(last_value(image_id IGNORE NULLS) OVER w, 0) AS image_id,
    coalesce(last_value(speed_id IGNORE NULLS) OVER w, 0) AS speed_id,
    (sum(CASE WHEN verb = 'situation' AND target = 'speed' THEN 1 ELSE 0 END) OVER w) % 2 = 0 AS speed_on,
    (sum(CASE WHEN verb = 'situation' AND target = 'camera' THEN 1 ELSE 0 END) OVER w) % 2 = 0 AS camera_on
  FROM parsed
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY cmd_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM history
