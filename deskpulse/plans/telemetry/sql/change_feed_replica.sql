SELECT athlete_id, reading_ts, hr, pace, envelope_id
FROM (
    SELECT * FROM vitals_history
    UNION ALL BY NAME
    SELECT * FROM ${unwrapped_changes}
    WHERE athlete_id <> '' AND reading_ts <> ''
         AND (event_name = 'REMOVE' OR event_name IN ('INSERT', 'MODIFY') AND has_image)
)
QUALIFY row_number() OVER (PARTITION BY athlete_id, reading_ts ORDER BY envelope_id DESC NULLS LAST, pos DESC) = 1
    AND event_name IS DISTINCT FROM 'REMOVE'
