-- PNG frames keyed by numeric stem, in capture order.
WITH frames AS (
  SELECT frame_id, any_value(vehicle_id) AS vehicle_id, any_value(frame_ts) AS frame_ts,
         any_value(file_name) AS file_name, any_value(content) AS content
  FROM camera_frames GROUP BY frame_id
), p AS (
  SELECT frame_id, vehicle_id, file_name,
         trim(split_part(file_name, '.', 1)) AS stem,
         regexp_replace(file_name, '[^0-9]', '', 'g') AS digits
  FROM frames WHERE content IS NOT NULL AND suffix(file_name, '.png')
), q AS (
  SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS frame_no,
         regexp_replace(digits, '^0+([0-9])', '\1') AS norm
  FROM p
)
SELECT frame_id, vehicle_id, file_name, frame_no,
       CASE WHEN frame_no IS NOT NULL THEN CAST(frame_no AS VARCHAR) || '.png' ELSE file_name END AS canonical_name,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY digits = '', length(norm), norm, file_name, frame_id) AS order_no
FROM q
