-- The counts that approx_active_athletes estimates.
WITH named AS (
    SELECT sent_at::DATE AS sent_date, athlete_id FROM ${checked_messages}
    WHERE seq IS NOT NULL AND json_type(doc, '$.athlete') = 'VARCHAR' AND athlete_id <> ''
)
SELECT sent_date, count(*) AS deliveries, count(DISTINCT athlete_id) AS day_athletes,
       (SELECT count(DISTINCT athlete_id) FROM named WHERE sent_date BETWEEN today.sent_date - 6 AND today.sent_date)
           AS week_athletes
FROM named AS today
GROUP BY sent_date
