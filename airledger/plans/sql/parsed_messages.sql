-- Every message with the fields of its payload, which are null where they are unusable.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
    FROM sensor_messages
), fields AS (
    SELECT *, body ->> 'timestamp' AS time_text,
        list_transform(
            json_extract(body, ['$.pm25', '$.pm10', '$.co2', '$.temperature', '$.humidity']),
            lambda field: CASE
                WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR field::VARCHAR IN ('"NaN"', '"Infinity"', '"-Infinity"')
                THEN TRY_CAST(field ->> '$' AS DOUBLE) END
        ) AS measures
    FROM documents
)
SELECT message_id, received_at, payload, body IS NOT NULL AS well_formed,
    body ->> 'deviceId' AS device_id,
    body ->> 'locationId' AS location_id,
    CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\d([T ]\d\d:.*)?$')
        THEN date_trunc('millisecond', TRY_CAST(time_text AS TIMESTAMPTZ)) END AS ts,
    measures[1] AS pm25, measures[2] AS pm10, measures[3] AS co2,
    measures[4] AS temperature, measures[5] AS humidity,
    CASE WHEN json_type(body -> 'aqi') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> 'aqi' AS INTEGER) END AS aqi
FROM fields
