WITH candidates AS (
    SELECT *, date_trunc('second', received_at) AS poll_at
    FROM arrived_writes
    QUALIFY row_number() OVER (
        PARTITION BY device_id, poll_at ORDER BY ts DESC, origin = 'DIRECT' DESC, source_id DESC
    ) = 1
), announced AS (
    SELECT *, false AS polled FROM arrived_writes WHERE origin = 'DIRECT'
    UNION ALL BY NAME
    SELECT *, true AS polled
    FROM candidates
    QUALIFY ts > greatest(to_timestamp(0), max(ts) OVER (
        PARTITION BY device_id ORDER BY poll_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))
)
SELECT DISTINCT client_id, origin, source_id, polled, received_at, device_id, ts, location_id,
    pm25, pm10, co2, temperature, humidity, aqi, alert_level
FROM announced JOIN feed_subscriptions USING (device_id)
WHERE subscribed_at <= received_at AND (disconnected_at IS NULL OR disconnected_at > received_at)
