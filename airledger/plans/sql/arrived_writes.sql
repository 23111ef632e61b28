-- The valid messages and the distinct submissions, numbered in the order in which they arrive.
WITH both_sources AS (
    SELECT *, processed_at AS received_at, 'MESSAGE' AS origin, message_id AS source_id
    FROM valid_readings
    UNION ALL BY NAME
    SELECT DISTINCT timed.*, received_at, 'DIRECT' AS origin, submission_id AS source_id
    FROM timed_submissions AS timed JOIN direct_readings USING (submission_id)
)
SELECT *, row_number() OVER (ORDER BY received_at, origin = 'DIRECT', source_id) AS turn
FROM both_sources
