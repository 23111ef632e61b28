SELECT device_id, location_id, window_start, window_end, utc_day, count(*) AS sample_count,
    avg(COLUMNS('^(pm25|pm10|co2|temperature|humidity|aqi)$')) AS "avg_\1", max(aqi) AS max_aqi
FROM windowed_readings
WHERE is_stored
GROUP BY ALL
