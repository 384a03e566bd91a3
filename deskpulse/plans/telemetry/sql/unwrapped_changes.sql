WITH members AS (
    SELECT envelope_id, pos, json_type(item, '$.dynamodb.NewImage') IS NOT DISTINCT FROM 'OBJECT' AS has_image,
           [CASE WHEN json_type(item, place) = 'VARCHAR' THEN json_extract_string(item, place) END
            FOR place IN ['$.eventName', '$.dynamodb.Keys.AthleteID.S', '$.dynamodb.Keys.Timestamp.S',
                          '$.dynamodb.NewImage.HR.N', '$.dynamodb.NewImage.Pace.N']] AS texts
    FROM ${batch_records} WHERE feed = 'changes'
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(one, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(one AS DOUBLE)) THEN try_cast(one AS DOUBLE) END FOR one IN texts[4:5]] AS n
    FROM members
)
SELECT envelope_id, pos, has_image, texts[1] AS event_name, texts[2] AS athlete_id, texts[3] AS reading_ts,
       n[1] AS hr, n[2] AS pace, texts[4] || ',' || texts[5] AS feature_line
FROM numbers
