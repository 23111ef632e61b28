WITH heard AS (
    SELECT device_id, location_id,
        ts NOT BETWEEN processed_at - INTERVAL 30 DAY AND processed_at + INTERVAL 60 SECOND
            AS redated,
        if(redated, processed_at, ts) AS moment
    FROM stream_device_history
    UNION ALL
    SELECT device_id, location_id, false, ts
    FROM valid_archive ANTI JOIN stream_device_history USING (device_id, ts)
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY device_id ORDER BY moment, location_id)
        - dense_rank() OVER (PARTITION BY device_id, location_id ORDER BY moment) AS stay
    FROM heard
    WHERE location_id IS NOT NULL
)
SELECT device_id, location_id, min(moment) AS started_at, max(moment) AS ended_at,
    count(*) AS reading_count, count(*) FILTER (redated) AS redated_count
FROM numbered
GROUP BY device_id, location_id, stay
