WITH days AS MATERIALIZED (
    SELECT device_id, signal_name, hour_start::DATE AS utc_day, avg(level - others_mean) AS bias
    FROM neighbour_hours
    GROUP BY ALL
)
SELECT device_id, signal_name, (count(DISTINCT early.utc_day) + 1)::INTEGER AS day_count,
    median((late.bias - early.bias) / (late.utc_day - early.utc_day)) AS drift_per_day,
    arg_max(late.bias, late.utc_day) AS last_bias
FROM days AS early JOIN days AS late USING (device_id, signal_name)
WHERE early.utc_day < late.utc_day
GROUP BY device_id, signal_name
HAVING day_count >= 3
