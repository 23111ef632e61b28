WITH marked AS (
    SELECT *, lag(alert_level) OVER in_order = 'NORMAL'
        OR ts > lag(ts) OVER in_order + INTERVAL 120 SECOND AS opens
    FROM stream_device_history
    WINDOW in_order AS (PARTITION BY device_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS episode
    FROM marked
    WHERE alert_level != 'NORMAL'
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at,
    arg_min(location_id, ts) AS location_id, count(*) AS reading_count,
    if(bool_or(alert_level = 'CRITICAL'), 'CRITICAL', 'WARNING') AS worst_level,
    max(aqi) AS peak_aqi, max(co2) AS peak_co2
FROM numbered
GROUP BY device_id, episode
