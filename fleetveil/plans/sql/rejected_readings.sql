-- Messages that cannot become readings, with the first reason.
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
)
SELECT vehicle_id, seq, msg_ts, reason, payload FROM classified WHERE reason IS NOT NULL
