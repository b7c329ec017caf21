-- The full typed 31-field trace of every valid message.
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
SELECT vehicle_id, seq, msg_ts,
       CASE WHEN regexp_full_match(fs[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[1] AS DOUBLE)) THEN TRY_CAST(fs[1] AS DOUBLE) END AS timestamp,
       CASE WHEN regexp_full_match(fs[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[2] AS DOUBLE)) THEN TRY_CAST(fs[2] AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[3] AS DOUBLE)) THEN TRY_CAST(fs[3] AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(fs[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[4] AS DOUBLE)) THEN TRY_CAST(fs[4] AS DOUBLE) END AS alt,
       CASE WHEN regexp_full_match(fs[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[5] AS DOUBLE)) THEN TRY_CAST(fs[5] AS DOUBLE) END AS roll,
       CASE WHEN regexp_full_match(fs[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[6] AS DOUBLE)) THEN TRY_CAST(fs[6] AS DOUBLE) END AS pitch,
       CASE WHEN regexp_full_match(fs[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[7] AS DOUBLE)) THEN TRY_CAST(fs[7] AS DOUBLE) END AS yaw,
       CASE WHEN regexp_full_match(fs[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[8] AS DOUBLE)) THEN TRY_CAST(fs[8] AS DOUBLE) END AS vn,
       CASE WHEN regexp_full_match(fs[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[9] AS DOUBLE)) THEN TRY_CAST(fs[9] AS DOUBLE) END AS ve,
       CASE WHEN regexp_full_match(fs[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[10] AS DOUBLE)) THEN TRY_CAST(fs[10] AS DOUBLE) END AS vf,
       CASE WHEN regexp_full_match(fs[11], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[11] AS DOUBLE)) THEN TRY_CAST(fs[11] AS DOUBLE) END AS vl,
       CASE WHEN regexp_full_match(fs[12], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[12] AS DOUBLE)) THEN TRY_CAST(fs[12] AS DOUBLE) END AS vu,
       CASE WHEN regexp_full_match(fs[13], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[13] AS DOUBLE)) THEN TRY_CAST(fs[13] AS DOUBLE) END AS ax,
       CASE WHEN regexp_full_match(fs[14], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[14] AS DOUBLE)) THEN TRY_CAST(fs[14] AS DOUBLE) END AS ay,
       CASE WHEN regexp_full_match(fs[15], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[15] AS DOUBLE)) THEN TRY_CAST(fs[15] AS DOUBLE) END AS az,
       CASE WHEN regexp_full_match(fs[16], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[16] AS DOUBLE)) THEN TRY_CAST(fs[16] AS DOUBLE) END AS af,
       CASE WHEN regexp_full_match(fs[17], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[17] AS DOUBLE)) THEN TRY_CAST(fs[17] AS DOUBLE) END AS al,
       CASE WHEN regexp_full_match(fs[18], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[18] AS DOUBLE)) THEN TRY_CAST(fs[18] AS DOUBLE) END AS au,
       CASE WHEN regexp_full_match(fs[19], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[19] AS DOUBLE)) THEN TRY_CAST(fs[19] AS DOUBLE) END AS wx,
       CASE WHEN regexp_full_match(fs[20], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[20] AS DOUBLE)) THEN TRY_CAST(fs[20] AS DOUBLE) END AS wy,
       CASE WHEN regexp_full_match(fs[21], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[21] AS DOUBLE)) THEN TRY_CAST(fs[21] AS DOUBLE) END AS wz,
       CASE WHEN regexp_full_match(fs[22], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[22] AS DOUBLE)) THEN TRY_CAST(fs[22] AS DOUBLE) END AS wf,
       CASE WHEN regexp_full_match(fs[23], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[23] AS DOUBLE)) THEN TRY_CAST(fs[23] AS DOUBLE) END AS wl,
       CASE WHEN regexp_full_match(fs[24], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[24] AS DOUBLE)) THEN TRY_CAST(fs[24] AS DOUBLE) END AS wu,
       CASE WHEN regexp_full_match(fs[25], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[25] AS DOUBLE)) THEN TRY_CAST(fs[25] AS DOUBLE) END AS pos_accuracy,
       CASE WHEN regexp_full_match(fs[26], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(fs[26] AS DOUBLE)) THEN TRY_CAST(fs[26] AS DOUBLE) END AS vel_accuracy,
       CASE WHEN regexp_full_match(fs[27], '[+-]?[0-9]+') THEN TRY_CAST(fs[27] AS INTEGER) END AS navstat,
       CASE WHEN regexp_full_match(fs[28], '[+-]?[0-9]+') THEN TRY_CAST(fs[28] AS INTEGER) END AS numsats,
       CASE WHEN regexp_full_match(fs[29], '[+-]?[0-9]+') THEN TRY_CAST(fs[29] AS INTEGER) END AS posmode,
       CASE WHEN regexp_full_match(fs[30], '[+-]?[0-9]+') THEN TRY_CAST(fs[30] AS INTEGER) END AS velmode,
       CASE WHEN regexp_full_match(fs[31], '[+-]?[0-9]+') THEN TRY_CAST(fs[31] AS INTEGER) END AS orimode
FROM classified WHERE reason IS NULL
