SELECT devices.location_id, location_name,
    concat_ws(', ', nullif(city, ''), nullif(country, '')) AS place,
    row_number() OVER (
        PARTITION BY devices.location_id ORDER BY device_name NULLS FIRST, device_id
    )::INTEGER AS row_no,
    device_id, device_name, ts, pm25, pm10, co2, temperature, humidity, aqi, alert_level
FROM devices JOIN locations USING (location_id) LEFT JOIN stream_latest_readings USING (device_id)
