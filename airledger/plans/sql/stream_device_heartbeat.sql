SELECT device_id, device_name, external_id, known.location_id, status, metrics, installed_at,
    location_name, greatest(last_seen_at, ts) AS last_seen_at,
    if(ts >= coalesce(known.last_seen_at, ts), processed_at, updated_at) AS updated_at
FROM sync_sensor_metadata AS known FULL JOIN stream_latest_readings USING (device_id)
