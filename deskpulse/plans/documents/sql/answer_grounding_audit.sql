WITH answers AS (
    SELECT response_id, request_id, list_distinct(regexp_extract_all(lower(answer), '[\p{L}\p{N}]+')) AS used
    FROM ${model_response_extract}
    JOIN (SELECT DISTINCT response_id, request_id FROM model_responses) USING (response_id)
    WHERE answer IS NOT NULL
)
SELECT response_id, request_id, document_id, len(used)::INT AS answer_words,
       len(list_intersect(used, regexp_extract_all(lower(extracted_text), '[\p{L}\p{N}]+')))::INT AS grounded_words,
       grounded_words / nullif(answer_words, 0) AS grounded_share
FROM answers JOIN ${asked_questions} USING (request_id)
WHERE error IS NULL
