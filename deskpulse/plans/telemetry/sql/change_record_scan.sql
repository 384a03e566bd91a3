SELECT envelope_id, pos, event_name, athlete_id, reading_ts,
       CASE WHEN error IS NULL THEN hr END AS hr, CASE WHEN error IS NULL THEN pace END AS pace,
       CASE WHEN error IS NULL THEN feature_line END AS feature_line, error
FROM (
    SELECT *, CASE WHEN NOT has_image THEN 'no_image' WHEN hr IS NULL OR pace IS NULL THEN 'bad_feature' END AS error
    FROM ${unwrapped_changes}
)
