WITH entries AS (
    SELECT device_id, 'READING' AS panel, ts, location_id, utc_day,
        strftime(ts, '%H:%M:%S') AS caption, aqi, pm25, floor(co2 / 10 + 0.5)::INTEGER AS co2_tens
    FROM stream_device_history
    UNION ALL BY NAME
    SELECT device_id, 'WINDOW' AS panel, window_start AS ts, location_id, utc_day,
        strftime(window_start, '%H:%M') AS caption, floor(avg_aqi + 0.5)::INTEGER AS aqi, max_aqi
    FROM stream_rolling_aggregates
    UNION ALL BY NAME
    SELECT device_id, 'ALERT' AS panel, ts, location_id, utc_day, message AS caption
    FROM stream_alerts
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, panel ORDER BY ts DESC, location_id) AS age
    FROM entries
    WHERE utc_day = DATE '2025-11-11'
    QUALIFY age <= 60
)
SELECT device_id, panel,
    row_number() OVER (
        PARTITION BY device_id, panel ORDER BY if(panel = 'ALERT', age, -age)
    )::INTEGER AS row_no,
    ts, location_id, caption, aqi, max_aqi, pm25, co2_tens
FROM kept
