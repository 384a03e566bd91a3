SELECT object_id, object_key, count(envelope_id) AS notifications,
       CASE WHEN bool_or(handled AND raw_key = object_key) THEN 'reached' WHEN bool_or(handled) THEN 'missed_encoding'
            WHEN notifications > 0 THEN 'missed_position' ELSE 'no_event' END AS state
FROM feedback_objects AS file
LEFT JOIN (SELECT * FROM ${object_event_scan} WHERE consumer = 'feedback') AS named
    ON named.bucket_name = file.bucket_name AND object_key IN (raw_key, decoded_key)
GROUP BY object_id, object_key
