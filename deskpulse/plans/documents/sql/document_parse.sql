WITH events AS (
    SELECT envelope_id, bucket_name, decoded_key AS filename, sha1('document:' || envelope_id) AS h
    FROM (SELECT envelope_id FROM object_events WHERE consumer = 'documents')
    LEFT JOIN (SELECT * FROM ${object_event_scan} WHERE handled) USING (envelope_id)
)
SELECT envelope_id, filename,
       CASE WHEN filename IS NULL THEN 'bad_event' WHEN stitched IS NULL THEN 'not_found'
            WHEN has_null_line THEN 'bad_block' END AS error,
       CASE WHEN error IS NULL THEN stitched END AS extracted_text,
       CASE WHEN error IS NULL THEN 'Processed' END AS status,
       CASE WHEN error IS NULL THEN concat_ws('-', h[1:8], h[9:12], '5' || h[14:16], '8' || h[18:20], h[21:32]) END
           AS document_id
FROM events LEFT JOIN ${stitched_files} USING (bucket_name, filename)
