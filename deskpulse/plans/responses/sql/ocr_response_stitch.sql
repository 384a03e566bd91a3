WITH replies AS (
    SELECT response_id, json_extract(try_cast(body AS JSON), '$.Blocks') AS blocks
    FROM (SELECT DISTINCT * FROM model_responses) WHERE kind = 'ocr'
), picked AS (
    SELECT *, [item FOR item IN json_extract(blocks, '$[*]') IF (item ->> 'BlockType') = 'LINE'] AS lines FROM replies
)
SELECT response_id,
       CASE WHEN json_type(blocks) IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            WHEN list_bool_or([json_type(item, '$.Text') IS DISTINCT FROM 'VARCHAR' FOR item IN lines]) THEN 'bad_block'
       END AS error,
       CASE WHEN error IS NULL THEN json_array_length(blocks)::INT END AS block_count,
       CASE WHEN error IS NULL THEN len(lines)::INT END AS line_count,
       CASE WHEN error IS NULL THEN regexp_replace(
           coalesce(array_to_string([json_extract_string(item, '$.Text') FOR item IN lines], ' '), ''),
           '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') END AS extracted_text
FROM picked
