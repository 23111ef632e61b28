WITH RECURSIVE notices AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS notice_no
    FROM stream_live_alerts
), successors AS MATERIALIZED (
    SELECT device_id, sent.notice_no, min(later.notice_no) AS next_no
    FROM notices AS sent JOIN notices AS later USING (device_id)
    WHERE later.ts >= sent.ts + INTERVAL 60 SECOND
        OR later.ts > sent.ts AND later.alert_level = 'CRITICAL' AND sent.alert_level = 'WARNING'
    GROUP BY ALL
), paged AS (
    SELECT device_id, notice_no, 0::BIGINT AS suppressed_before FROM notices WHERE notice_no = 1
    UNION ALL
    SELECT device_id, next_no, next_no - notice_no - 1
    FROM paged JOIN successors USING (device_id, notice_no)
)
SELECT device_id, ts, location_id, alert_level, suppressed_before
FROM paged JOIN notices USING (device_id, notice_no)
