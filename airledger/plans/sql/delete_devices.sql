WITH judged AS (
    SELECT change_id, device_id, device_id IN (SELECT device_id FROM devices)
        AND change_id = min(change_id) OVER (PARTITION BY device_id) AS removes,
        device_id IN (SELECT device_id FROM sync_sensor_metadata) AS described
    FROM device_changes
    WHERE operation = 'DELETE'
)
SELECT change_id, device_id, if(removes, 'APPLIED', 'NOT_FOUND') AS outcome,
    if(removes, external_id, NULL) AS external_id, removes AND described AS metadata_removed,
    count(ts) FILTER (removes) AS readings_kept
FROM judged LEFT JOIN devices USING (device_id) LEFT JOIN archived_readings USING (device_id)
GROUP BY ALL
