-- Each delivery landed once with its payload text.
SELECT DISTINCT vehicle_id, seq, msg_ts, decode(value) AS payload FROM gps_messages
