-- Frame messages per vehicle in capture order.
WITH frames AS (
  SELECT frame_id, any_value(vehicle_id) AS vehicle_id, any_value(frame_ts) AS frame_ts,
         any_value(file_name) AS file_name, any_value(content) AS content
  FROM camera_frames GROUP BY frame_id
), p AS (
  SELECT frame_id, vehicle_id, file_name, content,
         regexp_replace(file_name, '[^0-9]', '', 'g') AS digits
  FROM frames WHERE content IS NOT NULL AND suffix(file_name, '.png')
), q AS (
  SELECT *, regexp_replace(digits, '^0+([0-9])', '\1') AS norm FROM p
)
SELECT vehicle_id,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY digits = '', length(norm), norm, file_name, frame_id) - 1 AS msg_offset,
       frame_id, NULL::BLOB AS msg_key, content AS value
FROM q
