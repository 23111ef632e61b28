WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 120 SECOND AS opens
    FROM valid_readings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS reading_count,
    count(*) FILTER (alert_level != 'NORMAL') AS alert_count
FROM numbered
GROUP BY device_id, session_no
