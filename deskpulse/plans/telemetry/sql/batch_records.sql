WITH lists AS (
    SELECT envelope_id, feed, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS items FROM record_batches
)
SELECT envelope_id, feed, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item FROM lists
