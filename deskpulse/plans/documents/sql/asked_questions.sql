-- Each question once, with its document's text or its error.
WITH asked AS (
    SELECT request_id, route, received_at, coalesce(doc ->> 'question', 'None') AS question,
           CASE WHEN json_type(doc, '$.document_id') = 'VARCHAR'
                THEN nullif(doc ->> 'document_id', '') END AS document_id
    FROM ${parsed_requests} WHERE route IN ('copilot', 'bot')
)
SELECT asked.*, extracted_text,
       CASE WHEN asked.document_id IS NULL THEN 'no_document_id' WHEN found.document_id IS NULL THEN 'not_found'
            WHEN extracted_text IS NULL THEN 'no_text' END AS error
FROM asked LEFT JOIN parsed_documents AS found ON found.document_id = asked.document_id
