SELECT request_id, document_id,
       concat_ws(chr(10) || repeat(' ', 8),
           '',
           'You are an internal corporate assistant. Answer the user''s question using ONLY the document text provided below. ',
           'If the answer is not contained in the text, say "I cannot find this in the provided document." Do not guess.',
           '', '---DOCUMENT TEXT---', extracted_text, '', '---USER QUESTION---', question, '') AS prompt,
       0.1::DOUBLE AS temperature
FROM ${asked_questions}
WHERE route = 'copilot' AND error IS NULL
