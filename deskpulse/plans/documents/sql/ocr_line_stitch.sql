SELECT file.bucket_name, filename, stitched AS extracted_text, has_null_line, count(envelope_id) AS notifications
FROM ${stitched_files} AS file
LEFT JOIN (SELECT * FROM ${object_event_scan} WHERE handled AND consumer = 'documents') AS named
    ON named.bucket_name = file.bucket_name AND decoded_key = filename
GROUP BY ALL
