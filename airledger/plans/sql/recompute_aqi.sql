SELECT device_id, ts, aqi AS reported_aqi,
    CASE WHEN NOT isnan(pm25) AND NOT isnan(pm10) THEN least(greatest(
        floor(greatest(pm25 / 35.4::DOUBLE * 100, pm10 / 154 * 100) + 0.5), 1), 500)::INTEGER
    END AS derived_aqi,
    aqi != derived_aqi AS differs
FROM archived_readings
