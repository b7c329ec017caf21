-- Speed walk after the first ten readings of each vehicle.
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
)
SELECT vehicle_id, seq, ts, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, seq) AS reading_no,
       CASE WHEN row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, seq) > 10 THEN 1 ELSE 0 END AS speed_policy,
       CASE WHEN sqrt((lat - 48.98561) * (lat - 48.98561) + (lon - 8.39571) * (lon - 8.39571)) < 0.00135 THEN 1 ELSE 0 END AS location_policy, 1 AS image_policy
FROM readings
