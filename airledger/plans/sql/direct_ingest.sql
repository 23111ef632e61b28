SELECT * EXCLUDE (submission_id),
    NULL::DOUBLE AS anomaly_score, NULL::VARCHAR AS alert_level, NULL::VARCHAR AS quality_status,
    NULL::TIMESTAMPTZ AS processed_at, NULL::BIGINT AS processing_latency_ms,
    count(DISTINCT location_id) OVER (PARTITION BY device_id, ts) AS location_rows,
    submission_id = max(submission_id) OVER (PARTITION BY device_id) AS is_latest
FROM timed_submissions
QUALIFY submission_id = max(submission_id) OVER (PARTITION BY device_id, ts)
