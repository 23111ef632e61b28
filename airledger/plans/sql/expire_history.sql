WITH streamed AS (
    SELECT *, utc_day < DATE '2025-11-07' AS late FROM stream_device_history
), entries AS (
    SELECT * FROM streamed
    UNION ALL BY NAME
    SELECT * REPLACE (ts::DATE AS utc_day), false AS late
    FROM archived_readings ANTI JOIN (SELECT * FROM streamed WHERE NOT late) USING (device_id, ts)
), checked AS (
    SELECT *, NOT late AND pm25 BETWEEN 0 AND 500 AND pm10 BETWEEN 0 AND 600
        AND co2 BETWEEN 250 AND 10000 AND temperature BETWEEN -50 AND 70
        AND humidity BETWEEN 0 AND 100 AND aqi BETWEEN 0 AND 500 AS sound
    FROM entries
)
SELECT device_id, utc_day, utc_day < DATE '2025-11-11' AS expired,
    count(*) FILTER (NOT late) AS reading_count, count(*) FILTER (sound) AS valid_count,
    count(*) FILTER (late) AS late_count,
    avg(COLUMNS('^(pm25|pm10|co2|temperature|humidity|aqi)$')) FILTER (sound) AS "avg_\1",
    max(aqi) FILTER (sound) AS max_aqi
FROM checked
GROUP BY ALL
