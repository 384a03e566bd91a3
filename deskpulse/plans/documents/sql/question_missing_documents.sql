SELECT document_id,
       count(*) FILTER (route = 'copilot') AS copilot_questions, count(*) FILTER (route = 'bot') AS bot_questions,
       min(received_at) AS first_asked, max(received_at) AS last_asked
FROM ${asked_questions}
WHERE error = 'not_found'
GROUP BY document_id
