-- Every message of the three topics once, its payload as received.
SELECT DISTINCT 'gps' AS topic, vehicle_id, seq AS record_id, msg_ts,
       NULL::TIMESTAMPTZ AS event_ts, value
FROM gps_messages
UNION ALL
SELECT DISTINCT 'img', vehicle_id, frame_id, msg_ts, frame_ts, content FROM camera_frames
UNION ALL
SELECT DISTINCT 'user', vehicle_id, seq, msg_ts, cmd_ts, encode(line) FROM user_commands
