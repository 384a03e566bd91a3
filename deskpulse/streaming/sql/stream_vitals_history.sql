SELECT athlete_id, reading_ts, hr, pace, envelope_id
FROM (
    SELECT * FROM vitals_history
    UNION ALL BY NAME
    SELECT *, ts AS reading_ts FROM ${checked_messages} WHERE good AND queue_name = 'vitals' AND envelope_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY athlete_id, reading_ts ORDER BY envelope_id DESC NULLS LAST, pos DESC) = 1
