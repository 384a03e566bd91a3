-- Holds for the stand-in model, which quotes the document.
SELECT request_id, route, document_id, answer, NULL::VARCHAR AS failure FROM ${answered_questions} WHERE error IS NULL
