WITH split AS (
    SELECT *,
         string_split(regexp_replace(extracted_text, '([.!?])[\s\v\x85\p{Z}]+', '\1' || chr(1), 'g'), chr(1)) AS parts
    FROM ${stored_documents} WHERE extracted_text IS NOT NULL
), counted AS (
    SELECT *, [len(list_intersect(regexp_extract_all(lower(part), '[\p{L}\p{N}]+'),
                                  ['how', 'long', 'is', 'the', 'refund', 'period'])) FOR part IN parts] AS shared
    FROM split
)
SELECT stored_id, envelope_id, filename, list_max(shared)::INT AS shared_words,
       if(shared_words > 0, parts[list_position(shared, shared_words)],
          'I cannot find this in the provided document.') AS answer
FROM counted
