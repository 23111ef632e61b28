WITH versions AS (
    SELECT utc_day, count(DISTINCT date_trunc('hour', processed_at)) AS batches_before,
        count(*) AS rows_before
    FROM valid_readings
    GROUP BY ALL
), kept AS (
    SELECT utc_day, count(*) AS rows_after, count(DISTINCT device_id) AS device_count,
        sum(aqi)::BIGINT AS aqi_sum
    FROM stream_device_history
    GROUP BY ALL
)
SELECT * FROM versions JOIN kept USING (utc_day)
