SELECT message_id, device_id, location_id, ts, alert_level
FROM alert_versions AS own
WHERE EXISTS (
    SELECT 1 FROM alert_versions AS witness
    WHERE witness.location_id = own.location_id AND witness.device_id != own.device_id
        AND abs(epoch_ms(witness.ts) - epoch_ms(own.ts)) <= 60000
)
