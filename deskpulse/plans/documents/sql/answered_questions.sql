WITH split AS (
    SELECT *, regexp_extract_all(lower(question), '[\p{L}\p{N}]+') AS asked,
           string_split(regexp_replace(extracted_text, '([.!?])[\s\v\x85\p{Z}]+', '\1' || chr(1), 'g'), chr(1)) AS parts
    FROM ${asked_questions}
), counted AS (
    SELECT *, [len(list_intersect(regexp_extract_all(lower(part), '[\p{L}\p{N}]+'), asked)) FOR part IN parts] AS shared
    FROM split
)
SELECT request_id, route, received_at, document_id, error, list_max(shared) AS most,
       CASE WHEN error IS NULL THEN 200 WHEN error = 'not_found' THEN 404 ELSE 500 END AS status_code,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN most > 0 THEN parts[list_position(shared, most)]
            WHEN route = 'copilot' THEN 'I cannot find this in the provided document.'
            ELSE 'I apologize, but for security reasons, I can only assist with information contained in the current document.'
       END AS answer
FROM counted
