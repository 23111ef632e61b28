SELECT * FROM stream_device_history
UNION ALL BY NAME
SELECT * FROM archived_readings ANTI JOIN stream_device_history USING (device_id, ts)
