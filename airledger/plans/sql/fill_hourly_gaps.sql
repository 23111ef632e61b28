WITH hours AS (
    SELECT device_id, hour_start, avg(pm25) AS pm25 FROM valid_archive GROUP BY ALL
), gaps AS (
    SELECT *, lead(pm25) OVER in_order AS next_pm25,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS distance
    FROM hours
    WINDOW in_order AS (PARTITION BY device_id ORDER BY hour_start)
), steps AS (
    SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 4
)
SELECT *, false AS interpolated FROM hours
UNION ALL
SELECT device_id, hour_start + to_hours(step), pm25 + (next_pm25 - pm25) * step / distance, true
FROM steps
