SELECT * FROM ${vitals_change_feed}
WHERE coalesce(seq > (SELECT max(seq) FROM telemetry_messages WHERE sent_at < TIMESTAMP '2024-01-02'), true)
