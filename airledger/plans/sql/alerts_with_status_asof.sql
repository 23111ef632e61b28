WITH requests AS (
    SELECT * FROM device_changes SEMI JOIN devices USING (device_id)
    WHERE operation = 'UPDATE' AND list_contains(set_fields, 'status')
        AND status IN ('ACTIVE', 'INACTIVE', 'MAINTENANCE')
)
SELECT alerts.device_id, ts, alert_level,
    coalesce(requests.status, devices.status) AS device_status, changed_at AS status_since
FROM stream_alerts AS alerts
LEFT JOIN devices USING (device_id)
LEFT JOIN requests ON requests.device_id = alerts.device_id AND changed_at <= ts
QUALIFY row_number() OVER (
    PARTITION BY alerts.device_id, ts ORDER BY changed_at DESC, change_id DESC
) = 1
