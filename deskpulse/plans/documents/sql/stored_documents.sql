SELECT document_id, document_id AS stored_id, NULL::BIGINT AS envelope_id, filename, extracted_text, status
FROM parsed_documents
UNION ALL
SELECT document_id, NULL, envelope_id, filename, extracted_text, status FROM ${document_parse} WHERE error IS NULL
