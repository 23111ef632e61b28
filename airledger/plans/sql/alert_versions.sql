-- An alert for every alerting reading, repeats included.
SELECT device_id, ts, utc_day, location_id, alert_level, 'AIR_QUALITY' AS alert_type,
    'Air quality ' || alert_level || ': AQI ' || aqi || ', CO2 ' || co2 || ' ppm' AS message,
    'AQI' AS metric, aqi::DOUBLE AS metric_value,
    if(alert_level = 'CRITICAL', 151, 101)::DOUBLE AS threshold, anomaly_score,
    message_id, processed_at
FROM valid_readings
WHERE alert_level != 'NORMAL'
