-- Each alert request once. The alert columns mean nothing where there is an error.
SELECT request_id, route, received_at,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.subject') <> 'VARCHAR' THEN 'bad_subject' END AS error,
       'alerts' AS topic,
       left(coalesce(doc ->> 'subject', 'Automated System Alert'), 100) AS subject,
       if(json_exists(doc, '$.message'), doc ->> 'message',
          'A new critical event occurred in your serverless pipeline.') AS message,
       concat_ws('-', h[1:8], h[9:12], '5' || h[14:16], '8' || h[18:20], h[21:32]) AS message_id
FROM (
    SELECT * REPLACE (if(body IS NULL, '{}'::JSON, doc) AS doc), sha1('alert:alerts:' || request_id) AS h
    FROM ${parsed_requests} WHERE route = 'alert'
)
