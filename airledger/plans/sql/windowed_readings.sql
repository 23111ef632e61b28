-- Each valid reading once for each of its six windows.
WITH repeated AS (
    SELECT *, message_id = max(message_id) OVER (PARTITION BY device_id, ts) AS is_stored
    FROM valid_readings
), stepped AS (
    SELECT *, floor(epoch(ts) / 10) - unnest(range(6)) AS step FROM repeated
)
SELECT * EXCLUDE (step, utc_day), to_timestamp(step * 10) AS window_start,
    to_timestamp(step * 10 + 60) AS window_end, window_start::DATE AS utc_day
FROM stepped
