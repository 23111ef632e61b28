WITH compared AS (
    SELECT device_id, unnest([
            if(external_id IS NULL, 'UNREGISTERED', NULL),
            if(status = 'ACTIVE' AND ts IS NULL, 'SILENT', NULL),
            if(external_id IS NOT NULL AND ts IS NOT NULL
                AND devices.location_id IS DISTINCT FROM latest.location_id, 'MISPLACED', NULL),
            if(external_id IS NOT NULL AND ts IS NOT NULL
                AND status IS DISTINCT FROM 'ACTIVE', 'NOT_ACTIVE', NULL)
        ]) AS finding,
        status, devices.location_id AS registry_location_id,
        latest.location_id AS reading_location_id, ts AS last_ts
    FROM devices FULL JOIN stream_latest_readings AS latest USING (device_id)
)
SELECT * FROM compared WHERE finding IS NOT NULL
