WITH checks AS (
    SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (
        SELECT *, if(queue_name = 'vitals', ['athlete', 'timestamp', 'hr', 'pace'], ['athlete', 'timestamp']) AS names
        FROM ${checked_messages} WHERE NOT good AND seq IS NOT NULL AND queue_name IN ('vitals', 'training')
    )
)
SELECT seq, message_id, queue_name,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN kind IS NULL THEN CASE WHEN queue_name = 'vitals' THEN 'missing' END
            WHEN kind = 'NULL' THEN 'null'
            WHEN if(place <= 2, kind <> 'VARCHAR', kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'wrong_type'
            WHEN json_extract_string(doc, '$.' || name) = '' THEN 'empty' END AS reason,
       CASE WHEN reason <> 'malformed' THEN name END AS field_name, body
FROM (SELECT *, json_type(doc, '$.' || name) AS kind FROM checks)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY place) = 1
