WITH objects AS (
    SELECT message_id, reason, unnest(CASE WHEN json_valid(payload) THEN
        if(json_type(payload) = 'ARRAY', json_extract(payload, '$[*]'), [payload::JSON])
    END) AS body
    FROM quarantine_messages
), renamed AS (
    SELECT *, map(
        list_transform(json_keys(body), lambda name: lower(replace(name, '_', ''))),
        json_extract_string(body, '$.*')
    ) AS fields
    FROM objects
), typed AS (
    SELECT message_id, reason, fields['deviceid'] AS device_id, fields['locationid'] AS location_id,
        CASE WHEN regexp_matches(fields['timestamp'], '^\d{13}$')
                THEN epoch_ms(fields['timestamp']::BIGINT)::TIMESTAMPTZ
            WHEN regexp_matches(fields['timestamp'], '^\d{4}-\d\d-\d\d([T ]\d\d:.*)?$')
                THEN date_trunc('millisecond', TRY_CAST(fields['timestamp'] AS TIMESTAMPTZ))
        END AS ts,
        TRY_CAST(fields['pm25'] AS DOUBLE) AS pm25, TRY_CAST(fields['pm10'] AS DOUBLE) AS pm10,
        TRY_CAST(fields['co2'] AS DOUBLE) AS co2,
        TRY_CAST(fields['temperature'] AS DOUBLE) AS temperature,
        TRY_CAST(fields['humidity'] AS DOUBLE) AS humidity,
        TRY_CAST(fields['aqi'] AS DOUBLE) AS reported
    FROM renamed
)
SELECT * EXCLUDE (reported),
    floor(coalesce(reported, least(greatest(pm25 / 35.4::DOUBLE * 100, pm10 / 154 * 100, 1), 500))
        + 0.5)::INTEGER AS aqi,
    reported IS NULL AS aqi_derived
FROM typed
WHERE device_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL
    AND pm25 BETWEEN 0 AND 500 AND pm10 BETWEEN 0 AND 600 AND co2 BETWEEN 250 AND 10000
    AND temperature BETWEEN -50 AND 70 AND humidity BETWEEN 0 AND 100
    AND coalesce(reported, 0) BETWEEN 0 AND 500
