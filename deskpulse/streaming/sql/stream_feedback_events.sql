SELECT result_key, original_file, envelope_id, sentiment, positive, negative, neutral, mixed
FROM ${feedback_sentiment}
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY result_key ORDER BY envelope_id DESC) = 1
