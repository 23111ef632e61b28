SELECT request_id, target_id, device_id IS NOT NULL AS found, location_id,
    latest.* EXCLUDE (device_id, location_id)
FROM api_requests LEFT JOIN stream_latest_readings AS latest ON device_id = target_id
WHERE endpoint = 'latest_reading'
