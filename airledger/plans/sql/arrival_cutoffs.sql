-- The lateness cutoff that each valid reading meets in a run with one batch a minute.
SELECT message_id, max(ts) OVER (
    ORDER BY floor(epoch(processed_at) / 60) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) - INTERVAL 2 MINUTE AS cutoff
FROM valid_readings
