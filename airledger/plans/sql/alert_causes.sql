WITH explained AS (
    SELECT *, CASE alert_level
        WHEN 'CRITICAL'
            THEN concat_ws('+', if(aqi >= 151, 'AQI', NULL), if(co2 >= 2000, 'CO2', NULL))
        ELSE concat_ws('+', if(aqi >= 101, 'AQI', NULL), if(co2 >= 1200, 'CO2', NULL),
            if(anomaly_score >= 2.5, 'SCORE', NULL)) END AS cause
    FROM valid_readings
    WHERE alert_level != 'NORMAL'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY device_id, ts)
)
SELECT location_id, utc_day, alert_level, cause, count(*) AS alert_count,
    count(DISTINCT device_id) AS device_count
FROM explained
GROUP BY ALL
