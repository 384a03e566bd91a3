WITH counted AS (
    SELECT message_id, count(*) AS receives, min(n) FILTER (succeeded AND n <= 3) AS success
    FROM ${numbered_receives} GROUP BY message_id
)
SELECT counted.message_id,
       CASE WHEN success IS NOT NULL THEN 'delivered' WHEN receives >= 3 THEN 'dead' ELSE 'pending' END AS state,
       receives, coalesce(receives - deciding.n, 0) AS extra_receives, deciding.attempted_at AS decided_at
FROM counted
LEFT JOIN ${numbered_receives} AS deciding
    ON deciding.message_id = counted.message_id AND deciding.n = coalesce(success, 3)
