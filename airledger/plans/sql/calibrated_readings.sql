WITH corrected AS (
    SELECT *, gain IS NOT NULL AS calibrated,
        least(greatest(gain * pm25 + intercept, 0), 500) AS dust,
        floor(greatest(dust / 35.4::DOUBLE * 100, pm10 / 154 * 100) + 0.5) AS derived
    FROM valid_archive LEFT JOIN calibrate_sensors USING (device_id)
)
SELECT device_id, ts, location_id, pm25 AS reported_pm25, if(calibrated, dust, pm25) AS pm25,
    aqi AS reported_aqi, if(calibrated, least(greatest(derived, 1), 500)::INTEGER, aqi) AS aqi,
    calibrated
FROM corrected
