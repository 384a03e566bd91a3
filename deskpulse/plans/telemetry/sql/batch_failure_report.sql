WITH records AS (
    SELECT envelope_id, pos, good, min(pos) FILTER (NOT good) OVER (PARTITION BY envelope_id) AS bad
    FROM ${checked_messages} WHERE envelope_id IS NOT NULL
), batches AS (
    SELECT envelope_id, feed, coalesce(json_type(try_cast(payload AS JSON), '$.Records') = 'ARRAY', false) AS readable
    FROM record_batches WHERE feed IN ('training', 'vitals')
)
SELECT envelope_id, feed,
       CASE WHEN NOT readable THEN 'unreadable' WHEN bad IS NULL THEN 'complete' ELSE 'stopped' END AS outcome,
       CASE WHEN readable THEN count(pos)::INT END AS record_count, bad AS first_bad_pos,
       CASE WHEN readable THEN (count(pos) FILTER (bad IS NULL OR pos < bad))::INT END AS written,
       CASE WHEN readable THEN (count(*) FILTER (good AND pos > bad))::INT END AS good_unreached
FROM batches LEFT JOIN records USING (envelope_id)
GROUP BY envelope_id, feed, readable, bad
