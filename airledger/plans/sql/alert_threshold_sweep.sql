WITH by_aqi AS (SELECT unnest([76, 101, 126]) AS aqi_limit),
by_co2 AS (SELECT *, unnest([1000, 1200, 1500]) AS co2_limit FROM by_aqi),
limits AS (SELECT *, unnest([2.0, 2.5, 3.0])::DOUBLE AS score_limit FROM by_co2)
SELECT limits.*, count(device_id) AS alert_count, count(DISTINCT device_id) AS device_count,
    count(*) FILTER (alert_level = 'NORMAL') AS added,
    (SELECT count(*) FROM stream_device_history WHERE alert_level != 'NORMAL')
        - count(*) FILTER (alert_level != 'NORMAL') AS removed
FROM limits LEFT JOIN stream_device_history
    ON aqi >= aqi_limit OR co2 >= co2_limit OR anomaly_score >= score_limit
GROUP BY aqi_limit, co2_limit, score_limit
