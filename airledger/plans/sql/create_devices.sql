WITH requests AS (
    SELECT change_id, changed_at, device_id, location_id, installed_at,
        regexp_replace(COLUMNS('device_name|external_id'),
            '^[\s\v\pZ\x85\x{FEFF}]+|[\s\v\pZ\x85\x{FEFF}]+$', '', 'g'),
        ['PM25', 'PM10', 'CO2', 'TEMPERATURE', 'HUMIDITY', 'AQI'] AS known_metrics,
        coalesce(status, 'ACTIVE') AS status, coalesce(metrics, known_metrics) AS metrics
    FROM device_changes
    WHERE operation = 'CREATE'
), checked AS (
    SELECT *, CASE
        WHEN device_id IN (SELECT device_id FROM devices)
            OR change_id > min(change_id) OVER (PARTITION BY device_id) THEN 'DUPLICATE_ID'
        WHEN coalesce(device_name, '') = '' OR coalesce(external_id, '') = ''
            OR coalesce(location_id, '') = '' THEN 'MISSING_FIELD'
        WHEN status NOT IN ('ACTIVE', 'INACTIVE', 'MAINTENANCE')
            OR len(list_filter(metrics, lambda entry: entry IN known_metrics)) < len(metrics)
            THEN 'BAD_VALUE'
        WHEN location_id NOT IN (SELECT location_id FROM locations) THEN 'UNKNOWN_LOCATION'
        END AS fault
    FROM requests
), judged AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN external_id IN (SELECT external_id FROM devices)
            OR change_id > min(change_id) OVER (PARTITION BY external_id, fault)
            THEN 'DUPLICATE_EXTERNAL_ID'
        ELSE 'APPLIED' END AS outcome
    FROM checked
)
SELECT change_id, outcome, device_id, device_name, external_id, location_id, status, metrics,
    installed_at, if(outcome = 'APPLIED', changed_at, NULL) AS created_at
FROM judged
