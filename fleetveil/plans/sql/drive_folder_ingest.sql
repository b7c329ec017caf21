-- Typed trace from recorded drive folders.
WITH f AS (
  SELECT DISTINCT drive_id, path, content FROM drive_files
), s AS (
  SELECT drive_id, CAST(regexp_extract(path, '(^|/)data/([0-9]+)[.]txt$', 2) AS INTEGER) AS sample_no,
         string_split(split_part(content, chr(10), 1), ' ') AS v
  FROM f WHERE regexp_matches(path, '(^|/)data/[0-9]+[.]txt$')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY drive_id ORDER BY sample_no) - 1 AS k FROM s
), l AS (
  SELECT drive_id, unnest(string_split(content, chr(10))) AS line,
         generate_subscripts(string_split(content, chr(10)), 1) - 1 AS k
  FROM f WHERE suffix(path, 'oxts/timestamps.txt')
), t AS (
  SELECT drive_id, k,
         timezone('UTC', strptime(left(trim(line), 26), '%Y-%m-%d %H:%M:%S.%f')) AS ts
  FROM l WHERE trim(line) <> ''
)
SELECT n.drive_id, n.sample_no, t.ts, epoch_us(t.ts) / 1e6 AS timestamp,
       CASE WHEN regexp_full_match(v[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[1] AS DOUBLE)) THEN TRY_CAST(v[1] AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(v[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[2] AS DOUBLE)) THEN TRY_CAST(v[2] AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(v[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[3] AS DOUBLE)) THEN TRY_CAST(v[3] AS DOUBLE) END AS alt,
       CASE WHEN regexp_full_match(v[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[4] AS DOUBLE)) THEN TRY_CAST(v[4] AS DOUBLE) END AS roll,
       CASE WHEN regexp_full_match(v[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[5] AS DOUBLE)) THEN TRY_CAST(v[5] AS DOUBLE) END AS pitch,
       CASE WHEN regexp_full_match(v[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[6] AS DOUBLE)) THEN TRY_CAST(v[6] AS DOUBLE) END AS yaw,
       CASE WHEN regexp_full_match(v[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[7] AS DOUBLE)) THEN TRY_CAST(v[7] AS DOUBLE) END AS vn,
       CASE WHEN regexp_full_match(v[8], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[8] AS DOUBLE)) THEN TRY_CAST(v[8] AS DOUBLE) END AS ve,
       CASE WHEN regexp_full_match(v[9], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[9] AS DOUBLE)) THEN TRY_CAST(v[9] AS DOUBLE) END AS vf,
       CASE WHEN regexp_full_match(v[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[10] AS DOUBLE)) THEN TRY_CAST(v[10] AS DOUBLE) END AS vl,
       CASE WHEN regexp_full_match(v[11], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[11] AS DOUBLE)) THEN TRY_CAST(v[11] AS DOUBLE) END AS vu,
       CASE WHEN regexp_full_match(v[12], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[12] AS DOUBLE)) THEN TRY_CAST(v[12] AS DOUBLE) END AS ax,
       CASE WHEN regexp_full_match(v[13], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[13] AS DOUBLE)) THEN TRY_CAST(v[13] AS DOUBLE) END AS ay,
       CASE WHEN regexp_full_match(v[14], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[14] AS DOUBLE)) THEN TRY_CAST(v[14] AS DOUBLE) END AS az,
       CASE WHEN regexp_full_match(v[15], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[15] AS DOUBLE)) THEN TRY_CAST(v[15] AS DOUBLE) END AS af,
       CASE WHEN regexp_full_match(v[16], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[16] AS DOUBLE)) THEN TRY_CAST(v[16] AS DOUBLE) END AS al,
       CASE WHEN regexp_full_match(v[17], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[17] AS DOUBLE)) THEN TRY_CAST(v[17] AS DOUBLE) END AS au,
       CASE WHEN regexp_full_match(v[18], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[18] AS DOUBLE)) THEN TRY_CAST(v[18] AS DOUBLE) END AS wx,
       CASE WHEN regexp_full_match(v[19], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[19] AS DOUBLE)) THEN TRY_CAST(v[19] AS DOUBLE) END AS wy,
       CASE WHEN regexp_full_match(v[20], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[20] AS DOUBLE)) THEN TRY_CAST(v[20] AS DOUBLE) END AS wz,
       CASE WHEN regexp_full_match(v[21], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[21] AS DOUBLE)) THEN TRY_CAST(v[21] AS DOUBLE) END AS wf,
       CASE WHEN regexp_full_match(v[22], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[22] AS DOUBLE)) THEN TRY_CAST(v[22] AS DOUBLE) END AS wl,
       CASE WHEN regexp_full_match(v[23], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[23] AS DOUBLE)) THEN TRY_CAST(v[23] AS DOUBLE) END AS wu,
       CASE WHEN regexp_full_match(v[24], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[24] AS DOUBLE)) THEN TRY_CAST(v[24] AS DOUBLE) END AS pos_accuracy,
       CASE WHEN regexp_full_match(v[25], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(v[25] AS DOUBLE)) THEN TRY_CAST(v[25] AS DOUBLE) END AS vel_accuracy,
       CASE WHEN regexp_full_match(v[26], '[+-]?[0-9]+') THEN TRY_CAST(v[26] AS INTEGER) END AS navstat,
       CASE WHEN regexp_full_match(v[27], '[+-]?[0-9]+') THEN TRY_CAST(v[27] AS INTEGER) END AS numsats,
       CASE WHEN regexp_full_match(v[28], '[+-]?[0-9]+') THEN TRY_CAST(v[28] AS INTEGER) END AS posmode,
       CASE WHEN regexp_full_match(v[29], '[+-]?[0-9]+') THEN TRY_CAST(v[29] AS INTEGER) END AS velmode,
       CASE WHEN regexp_full_match(v[30], '[+-]?[0-9]+') THEN TRY_CAST(v[30] AS INTEGER) END AS orimode
FROM n JOIN t ON n.drive_id = t.drive_id AND n.k = t.k
