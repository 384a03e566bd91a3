SELECT seq, message_id, sent_at, athlete_id, ts AS reading_ts, hr, pace
FROM ${checked_messages}
WHERE good AND queue_name = 'vitals' AND seq IS NOT NULL
