SELECT DISTINCT client_id, device_id, ts, location_id, pm25, pm10, co2, temperature, humidity, aqi,
    alert_level, processed_at
FROM stream_change_feed JOIN feed_subscriptions USING (device_id)
WHERE subscribed_at <= processed_at AND (disconnected_at IS NULL OR disconnected_at > processed_at)
