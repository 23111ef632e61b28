SELECT message_id, device_id, location_id, ts, ts::DATE AS utc_day,
    pm25, pm10, co2, temperature, humidity, aqi
FROM parsed_messages
WHERE device_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL
