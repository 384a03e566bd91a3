WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY route) AS total FROM ${parsed_requests} WHERE doc IS NOT NULL
)
SELECT route, member.key AS member_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS requests, count(*) / max(total) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM objects, json_each(doc) AS member
GROUP BY ALL
