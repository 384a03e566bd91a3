SELECT document_id, filename, count(request_id) AS questions,
       count(*) FILTER (most > 0) AS answered, count(*) FILTER (most = 0) AS fallbacks,
       fallbacks / nullif(answered + fallbacks, 0) AS fallback_rate, max(received_at) AS last_asked
FROM parsed_documents LEFT JOIN ${answered_questions} USING (document_id)
GROUP BY document_id, filename
