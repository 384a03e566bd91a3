SELECT response_id, responded_at, score
FROM ${model_response_extract} JOIN (SELECT DISTINCT response_id, responded_at FROM model_responses) USING (response_id)
WHERE score IS NOT NULL
