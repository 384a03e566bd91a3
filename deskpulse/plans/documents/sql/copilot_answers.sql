SELECT request_id, document_id, status_code, answer FROM ${answered_questions} WHERE route = 'copilot'
