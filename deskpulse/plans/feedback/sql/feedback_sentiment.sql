WITH events AS (
    SELECT envelope_id, bucket_name, raw_key AS object_key
    FROM (SELECT envelope_id FROM object_events WHERE consumer = 'feedback')
    LEFT JOIN (SELECT * FROM ${object_event_scan} WHERE handled) USING (envelope_id)
), files AS (
    SELECT * FROM ${classified_feedback}
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY created_at DESC, object_id DESC) = 1
)
SELECT envelope_id, object_key AS original_file,
       CASE WHEN object_key IS NULL THEN 'bad_event' WHEN object_id IS NULL THEN 'not_found'
            WHEN sentiment IS NULL THEN 'unreadable' END AS error,
       CASE WHEN error IS NULL THEN 'result-' || object_key || '.json' END AS result_key,
       sentiment, positive, negative, mixed, neutral
FROM events LEFT JOIN files USING (bucket_name, object_key)
