-- Each ticket request once. The ticket columns mean nothing where there is an error.
SELECT request_id, route, received_at, doc,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN route = 'portal' AND NOT (json_exists(doc, '$.customer_name') AND json_exists(doc, '$.issue'))
            THEN 'missing_field' END AS error,
       concat_ws('-', h[1:8], h[9:12], '5' || h[14:16], '8' || h[18:20], h[21:32]) AS ticket_id,
       CASE WHEN route = 'portal' THEN doc ->> 'customer_name'
            WHEN json_exists(doc, '$.name') THEN doc ->> 'name' ELSE 'Unknown' END AS customer_name,
       if(json_exists(doc, '$.issue'), doc ->> 'issue', 'No description') AS any_issue,
       CASE WHEN route = 'portal' THEN if(json_exists(doc, '$.priority'), doc ->> 'priority', 'Normal') END AS priority
FROM (SELECT *, sha1('ticket:' || request_id) AS h FROM ${parsed_requests} WHERE route IN ('ticket', 'portal'))
