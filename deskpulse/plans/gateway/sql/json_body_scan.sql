WITH expected(route, field_name) AS (
    VALUES ('ticket', 'name'), ('ticket', 'issue'),
           ('portal', 'customer_name'), ('portal', 'issue'), ('portal', 'priority'),
           ('alert', 'subject'), ('alert', 'message'),
           ('copilot', 'document_id'), ('copilot', 'question'),
           ('bot', 'document_id'), ('bot', 'question'),
           ('analyze', 'company')
)
SELECT request_id, field_name,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.' || field_name) IS NULL THEN 'absent'
            WHEN json_type(doc, '$.' || field_name) = 'NULL' THEN 'null'
            WHEN json_type(doc, '$.' || field_name) = 'VARCHAR' THEN 'string'
            ELSE 'other' END AS state,
       json_extract_string(doc, '$.' || field_name) AS field_value
FROM ${parsed_requests} JOIN expected USING (route)
