WITH placed AS (
    SELECT devices.location_id, device_id, ts, message_id,
        date_trunc('minute', processed_at) AS arrived,
        list_position(['NORMAL', 'WARNING', 'CRITICAL'], alert_level) AS grade
    FROM valid_readings JOIN devices USING (device_id)
    WHERE devices.location_id IN (SELECT location_id FROM locations)
), minutes AS (
    SELECT DISTINCT location_id, arrived AS minute_start FROM placed
), device_grades AS (
    SELECT location_id, minute_start, device_id, arg_max(grade, (ts, message_id)) AS grade
    FROM minutes JOIN placed USING (location_id)
    WHERE arrived <= minute_start
    GROUP BY ALL
), severities AS (
    SELECT location_id, minute_start, ['NORMAL', 'WARNING', 'CRITICAL'][max(grade)] AS severity
    FROM device_grades
    GROUP BY location_id, minute_start
)
SELECT location_id, minute_start,
    lag(severity, 1, 'NORMAL') OVER (PARTITION BY location_id ORDER BY minute_start)
        AS previous_severity,
    severity
FROM severities
QUALIFY severity != previous_severity
