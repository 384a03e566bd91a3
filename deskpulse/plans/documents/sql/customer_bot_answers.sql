SELECT request_id, status_code,
       CASE status_code WHEN 200 THEN answer WHEN 404 THEN 'Document not found.'
            ELSE 'Internal Server Error' END AS reply
FROM ${answered_questions}
WHERE route = 'bot'
