WITH writes AS (
    SELECT * FROM arrived_writes
    UNION ALL BY NAME
    SELECT *, 0 AS turn FROM archived_readings
), by_device AS (
    SELECT device_id, count(anomaly_score) > 0 AS scored, arg_max_null(aqi, turn) AS last_aqi
    FROM writes
    GROUP BY device_id, ts
), by_location AS (
    SELECT device_id, count(anomaly_score) > 0 AS scored, arg_max_null(aqi, turn) AS last_aqi
    FROM writes
    WHERE location_id IS NOT NULL
    GROUP BY device_id, ts, location_id
), since_last_submission AS (
    SELECT *
    FROM writes
    QUALIFY turn >= max(if(origin = 'DIRECT', turn, 0)) OVER (PARTITION BY device_id)
), newest AS (
    SELECT device_id, ts, location_id, pm25, pm10, co2, temperature, humidity, aqi,
        anomaly_score, alert_level, quality_status, processed_at, processing_latency_ms
    FROM since_last_submission
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, turn DESC) = 1
), totals AS (
    SELECT device_id,
        count(*) FILTER (own) AS history_rows,
        count(*) FILTER (own AND scored) AS history_scored,
        coalesce(sum(last_aqi) FILTER (own), 0)::BIGINT AS history_aqi_sum,
        count(*) FILTER (NOT own) AS location_rows,
        count(*) FILTER (NOT own AND scored) AS location_scored,
        coalesce(sum(last_aqi) FILTER (NOT own), 0)::BIGINT AS location_aqi_sum
    FROM (SELECT *, true AS own FROM by_device UNION ALL SELECT *, false FROM by_location)
    GROUP BY device_id
)
SELECT * FROM newest JOIN totals USING (device_id)
