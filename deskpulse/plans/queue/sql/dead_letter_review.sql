WITH held AS (
    SELECT message_id, decided_at AS dead_at, expires_at, try_cast(body AS JSON) AS doc
    FROM ${ticket_queue_lifecycle} JOIN (SELECT DISTINCT message_id, body FROM ticket_messages) USING (message_id)
    WHERE state = 'dead' AND NOT expired
)
SELECT message_id, dead_at, expires_at,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(doc, '$.customer_name') AND json_exists(doc, '$.issue') THEN 'valid'
            ELSE 'missing_field' END AS diagnosis,
       CASE WHEN diagnosis = 'valid' THEN doc ->> 'customer_name' END AS customer_name,
       CASE WHEN diagnosis = 'valid' THEN doc ->> 'issue' END AS issue,
       CASE WHEN diagnosis = 'valid'
            THEN if(json_exists(doc, '$.priority'), doc ->> 'priority', 'Normal') END AS priority
FROM held
