SELECT athlete_id, ts AS training_ts, instant AS training_time, activity, status, seq AS last_seq
FROM ${checked_messages} LEFT JOIN ${spelled_instants} USING (ts)
WHERE good AND queue_name = 'training' AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, ts ORDER BY seq DESC) = 1
