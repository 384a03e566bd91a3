SELECT message_id, seq, queue_name, sender_id, sent_at, body
FROM telemetry_messages
QUALIFY seq = min(seq) OVER (PARTITION BY message_id)
