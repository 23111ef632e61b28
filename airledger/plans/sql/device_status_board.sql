SELECT device_id, device_name, status, devices.location_id,
    coalesce(location_name, 'Unknown location') AS location_name,
    latest.location_id AS reading_location_id, ts, pm25, pm10, co2, temperature, humidity, aqi,
    coalesce(alert_level, 'NORMAL') AS severity, coalesce(processing_latency_ms, 0) AS latency_ms
FROM devices
LEFT JOIN locations USING (location_id)
LEFT JOIN stream_latest_readings AS latest USING (device_id)
