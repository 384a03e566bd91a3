SELECT seq, if(row_number() OVER in_order = 1, 'INSERT', 'MODIFY') AS event_name, athlete_id, reading_ts, hr, pace
FROM (SELECT * FROM vitals_history UNION ALL BY NAME SELECT * FROM ${vitals_writes})
WINDOW in_order AS (PARTITION BY athlete_id, reading_ts ORDER BY seq NULLS FIRST)
QUALIFY seq IS NOT NULL AND (hr IS DISTINCT FROM lag(hr) OVER in_order OR pace IS DISTINCT FROM lag(pace) OVER in_order)
