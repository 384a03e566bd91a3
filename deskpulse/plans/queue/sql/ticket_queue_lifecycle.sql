WITH states AS (
    SELECT message_id, sent_at, coalesce(strlen(body), 0) AS body_bytes,
           if(body_bytes > 262144, 'refused', coalesce(route.state, 'pending')) AS state,
           CASE WHEN body_bytes <= 262144 THEN route.decided_at END AS decided_at
    FROM (SELECT DISTINCT * FROM ticket_messages) LEFT JOIN ${dead_letter_route} AS route USING (message_id)
)
SELECT *, sent_at + CASE state WHEN 'pending' THEN INTERVAL 1 DAY WHEN 'dead' THEN INTERVAL 14 DAY END AS expires_at,
       coalesce(expires_at <= TIMESTAMP '2024-01-31', false) AS expired
FROM states
