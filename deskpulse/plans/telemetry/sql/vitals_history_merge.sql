SELECT athlete_id, reading_ts, instant AS reading_time, hr, pace, seq AS last_seq
FROM (SELECT * FROM vitals_history UNION ALL BY NAME SELECT * FROM ${vitals_writes})
LEFT JOIN ${spelled_instants} ON ts = reading_ts
QUALIFY row_number() OVER (PARTITION BY athlete_id, reading_ts ORDER BY seq DESC NULLS LAST) = 1
