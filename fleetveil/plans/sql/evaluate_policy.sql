-- Policy ids per reading.
WITH d AS (
  SELECT vehicle_id, seq, any_value(msg_ts) AS msg_ts, any_value(value) AS value
  FROM gps_messages GROUP BY vehicle_id, seq
), t AS (
  SELECT vehicle_id, seq, msg_ts, decode(value) AS payload FROM d
), s AS (
  SELECT vehicle_id, seq, msg_ts, payload,
         list_transform(string_split(CASE WHEN payload LIKE '%' || chr(13)
                                          THEN left(payload, length(payload) - 1)
                                          ELSE payload END, ','), lambda x: trim(x)) AS fs
  FROM t
), classified AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_value'
                 WHEN len(fs) < 31 THEN 'short_line'
                 WHEN (CASE WHEN regexp_full_match(fs[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[1] AS DOUBLE)) THEN TRY_CAST(fs[1] AS DOUBLE) END) IS NULL THEN 'bad_timestamp'
                 WHEN (CASE WHEN regexp_full_match(fs[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[2] AS DOUBLE)) THEN TRY_CAST(fs[2] AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[3] AS DOUBLE)) THEN TRY_CAST(fs[3] AS DOUBLE) END) IS NULL THEN 'bad_position'
            END AS reason
  FROM s
), readings AS (
  SELECT vehicle_id, seq, msg_ts, to_timestamp(0) + to_microseconds(CAST(round((CASE WHEN regexp_full_match(fs[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[1] AS DOUBLE)) THEN TRY_CAST(fs[1] AS DOUBLE) END) * 1000000) AS BIGINT)) AS ts,
         CASE WHEN regexp_full_match(fs[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[2] AS DOUBLE)) THEN TRY_CAST(fs[2] AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[3] AS DOUBLE)) THEN TRY_CAST(fs[3] AS DOUBLE) END AS lon, CASE WHEN regexp_full_match(fs[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[4] AS DOUBLE)) THEN TRY_CAST(fs[4] AS DOUBLE) END AS altitude,
         CASE WHEN regexp_full_match(fs[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[10] AS DOUBLE)) THEN TRY_CAST(fs[10] AS DOUBLE) END AS vel, CASE WHEN regexp_full_match(fs[13], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[13] AS DOUBLE)) THEN TRY_CAST(fs[13] AS DOUBLE) END AS acc_x, CASE WHEN regexp_full_match(fs[14], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[14] AS DOUBLE)) THEN TRY_CAST(fs[14] AS DOUBLE) END AS acc_y, payload
  FROM classified WHERE reason IS NULL
), cd AS (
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
), rs_u AS (
  SELECT vehicle_id, ts AS _t, 1 AS _p, seq AS _o, seq AS _rid,
         NULL::INTEGER AS location_id, NULL::INTEGER AS image_id, NULL::INTEGER AS speed_id,
         NULL::BOOLEAN AS speed_on, NULL::BOOLEAN AS camera_on
  FROM readings
  UNION ALL
  SELECT vehicle_id, cmd_ts, 0, seq, NULL, location_id, image_id, speed_id, speed_on, camera_on
  FROM history
), rs AS (
  SELECT vehicle_id, _t, _rid,
    coalesce(last_value(location_id IGNORE NULLS) OVER w, 0) AS location_id,
    coalesce(last_value(image_id IGNORE NULLS) OVER w, 0) AS image_id,
    coalesce(last_value(speed_id IGNORE NULLS) OVER w, 0) AS speed_id,
    coalesce(last_value(speed_on IGNORE NULLS) OVER w, true) AS speed_on,
    coalesce(last_value(camera_on IGNORE NULLS) OVER w, true) AS camera_on, _p
  FROM rs_u
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY _t, _p, _o
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), decided AS (
  SELECT r.vehicle_id, r.seq, r.ts, CAST(CASE WHEN s.speed_on THEN s.speed_id ELSE 0 END AS INTEGER) AS speed_policy,
         CAST(CASE WHEN sqrt((r.lat - 48.98561) * (r.lat - 48.98561) + (r.lon - 8.39571) * (r.lon - 8.39571)) < 0.00135 THEN 1 ELSE 0 END AS INTEGER) AS location_policy, CAST(CASE WHEN s.camera_on THEN 1 ELSE 0 END AS INTEGER) AS image_policy
  FROM readings r JOIN rs s ON s._p = 1 AND s.vehicle_id = r.vehicle_id AND s._rid = r.seq
)
SELECT * FROM decided
