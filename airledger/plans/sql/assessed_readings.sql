-- Streamed and archived readings, validated, scored and classified. Archived ones have no message.
WITH both_sources AS (
    SELECT * FROM decode_messages
    UNION ALL BY NAME
    SELECT * REPLACE (ts::DATE AS utc_day) FROM archived_readings
), measured AS (
    SELECT *, greatest(abs(pm25 - 12) / 35, abs(pm10 - 25) / 80, abs(co2 - 420) / 800,
        abs(temperature - 20) / 20, abs(humidity - 50) / 35) AS deviation
    FROM both_sources
)
SELECT * EXCLUDE (deviation),
    CASE WHEN pm25 BETWEEN 0 AND 500 AND pm10 BETWEEN 0 AND 600 AND co2 BETWEEN 250 AND 10000
        AND temperature BETWEEN -50 AND 70 AND humidity BETWEEN 0 AND 100 AND aqi BETWEEN 0 AND 500
        THEN 'VALID' ELSE 'INVALID' END AS quality_status,
    coalesce(round(TRY_CAST(deviation::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, deviation)
        AS anomaly_score,
    CASE WHEN quality_status = 'INVALID' THEN 'DATA_QUALITY'
        WHEN aqi >= 151 OR co2 >= 2000 THEN 'CRITICAL'
        WHEN aqi >= 101 OR co2 >= 1200 OR anomaly_score >= 2.5 THEN 'WARNING'
        ELSE 'NORMAL' END AS alert_level
FROM measured
