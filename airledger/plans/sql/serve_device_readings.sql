SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts DESC)::INTEGER AS row_no,
    device_id, location_id, history.* EXCLUDE (device_id, location_id, utc_day)
FROM api_requests
JOIN stream_device_history AS history ON device_id = target_id AND utc_day::VARCHAR = day_text
WHERE endpoint = 'device_readings'
QUALIFY row_no <= coalesce(row_limit, 100)
