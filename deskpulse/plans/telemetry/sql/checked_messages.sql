-- Single deliveries (with seq) and records of batches (with envelope_id), each with its fields and whether it is good.
WITH messages AS (
    SELECT * FROM telemetry_messages
    UNION ALL BY NAME
    SELECT envelope_id, pos, feed AS queue_name, body FROM ${record_batch_unnest}
)
SELECT *, try_cast(body AS JSON) AS doc,
       coalesce(doc ->> 'athlete', 'Unknown') AS athlete_id,
       coalesce(doc ->> 'timestamp', '0000-00-00T00:00:00Z') AS ts,
       try_cast(json_extract(doc, '$.hr')::VARCHAR AS DOUBLE) AS hr,
       try_cast(json_extract(doc, '$.pace')::VARCHAR AS DOUBLE) AS pace,
       if(json_exists(doc, '$.activity'), doc ->> 'activity', 'N/A') AS activity,
       if(json_exists(doc, '$.status'), doc ->> 'status', 'Processed') AS status,
       coalesce(json_type(doc) = 'OBJECT' AND athlete_id <> '' AND ts <> ''
                AND coalesce(json_type(doc, '$.athlete') = 'VARCHAR', queue_name = 'training')
                AND coalesce(json_type(doc, '$.timestamp') = 'VARCHAR', queue_name = 'training')
                AND (queue_name = 'training' OR hr IS NOT NULL AND pace IS NOT NULL), false) AS good
FROM messages
