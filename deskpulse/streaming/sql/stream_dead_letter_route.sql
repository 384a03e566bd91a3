SELECT message_id, seq AS dead_seq, attempted_at AS dead_at, sent_at, sent_at + INTERVAL 14 DAY AS expires_at, body
FROM ${dead_letter_route}
JOIN ${numbered_receives} USING (message_id)
LEFT JOIN (SELECT DISTINCT * FROM ticket_messages) USING (message_id)
WHERE state = 'dead' AND n = 3
