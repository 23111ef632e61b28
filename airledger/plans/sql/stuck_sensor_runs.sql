WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts) - row_number() OVER (
        PARTITION BY device_id, pm25, pm10, co2, temperature, humidity ORDER BY ts
    ) AS run
    FROM valid_archive
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS reading_count,
    pm25, pm10, co2, temperature, humidity
FROM numbered
GROUP BY device_id, run, pm25, pm10, co2, temperature, humidity
HAVING reading_count >= 4
