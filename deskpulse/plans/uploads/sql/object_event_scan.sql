-- DuckDB refuses escapes that are not UTF-8, so this holds for keys without them.
WITH lists AS (
    SELECT envelope_id, consumer, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS items FROM object_events
), records AS (
    SELECT envelope_id, consumer, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos FROM lists
)
SELECT envelope_id, pos, consumer, item ->> '$.s3.bucket.name' AS bucket_name, item ->> '$.s3.object.key' AS raw_key,
       url_decode(regexp_replace(replace(replace(raw_key, '+', ' '), '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g'))
           AS decoded_key,
       pos = 0 AS handled
FROM records
WHERE json_type(item, '$.s3.bucket.name') = 'VARCHAR' AND json_type(item, '$.s3.object.key') = 'VARCHAR'
