WITH replies AS (
    SELECT request_id, route, error,
           json_object('message', 'Ticket created successfully!', 'ticket_id', ticket_id) AS reply
    FROM ${checked_tickets}
    UNION ALL
    SELECT request_id, route, error,
           json_object('success', true, 'message', 'Alert broadcasted successfully!', 'message_id', message_id)
    FROM ${checked_alerts}
    UNION ALL
    SELECT request_id, route, CASE WHEN doc IS NULL THEN 'malformed' END,
           json_object('status', 'Success', 'company', if(json_exists(doc, '$.company'), doc ->> 'company', 'Amazon'))
    FROM ${parsed_requests} WHERE route = 'analyze'
    UNION ALL
    SELECT request_id, route, error, json_object('answer', answer) FROM ${answered_questions}
)
SELECT request_id, route,
       CASE WHEN error IS NULL THEN 200 WHEN error = 'not_found' THEN 404 ELSE 500 END AS status_code,
       if(route = 'portal' AND error IS NOT NULL, 400, status_code) AS gateway_code,
       CASE WHEN status_code = 200 THEN reply::VARCHAR
            WHEN status_code = 404 THEN if(route = 'bot', '"Document not found."', '"Document not found in database."')
            ELSE json_object('error', if(route IN ('portal', 'bot'), 'Internal Server Error', error))::VARCHAR
       END AS response_body
FROM replies
