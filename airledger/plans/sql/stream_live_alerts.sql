SELECT device_id, ts, location_id, alert_level,
    'Air quality ' || alert_level || ': AQI ' || aqi AS message
FROM stream_change_feed
WHERE alert_level != 'NORMAL'
