WITH announced AS (
    SELECT envelope_id, bucket_name, raw_key AS object_key FROM ${object_event_scan}
    WHERE handled AND envelope_id IN (SELECT envelope_id FROM object_events WHERE consumer = 'feedback')
), newest AS (
    SELECT * FROM ${classified_feedback}
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, object_id DESC) = 1
), candidates AS (
    SELECT * FROM announced JOIN newest USING (bucket_name, object_key)
    UNION ALL BY NAME
    SELECT * FROM ${classified_feedback}
)
SELECT 'result-' || object_key || '.json' AS result_key, object_key AS original_file, object_id,
       CASE WHEN envelope_id IS NULL THEN 'backfill' ELSE 'event' END AS origin,
       sentiment, positive, negative, neutral, mixed
FROM candidates
WHERE sentiment IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY object_key ORDER BY envelope_id DESC NULLS LAST, created_at DESC, object_id DESC
) = 1
