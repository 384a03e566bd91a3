SELECT object_key AS original_file, 'result-' || object_key || '.json' AS result_key,
       sentiment, positive, negative, neutral, mixed
FROM ${classified_feedback}
WHERE size_bytes > 0 AND sentiment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY created_at DESC, object_id DESC) = 1
