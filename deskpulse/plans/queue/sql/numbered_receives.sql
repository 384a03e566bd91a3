SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS n
FROM (SELECT DISTINCT * FROM delivery_attempts)
