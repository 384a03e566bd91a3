SELECT request_id, route, status_code, answer FROM ${answered_questions}
