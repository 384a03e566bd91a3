SELECT athlete_id, ts AS training_ts, activity, status, envelope_id
FROM ${checked_messages}
WHERE good AND queue_name = 'training' AND envelope_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY athlete_id, ts ORDER BY envelope_id DESC, pos DESC) = 1
