WITH pairs AS MATERIALIZED (
    SELECT device_id, level AS x, others_median AS y FROM neighbour_hours WHERE signal_name = 'pm25'
), fits AS (
    SELECT device_id, count(*) AS pair_count, regr_slope(y, x) AS gain,
        regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING pair_count >= 24 AND max(x) - min(x) > 0.01
)
SELECT fits.*, sqrt(avg(pow(y - x, 2))) AS rmse_before,
    sqrt(avg(pow(y - gain * x - intercept, 2))) AS rmse_after
FROM fits JOIN pairs USING (device_id)
GROUP BY ALL
