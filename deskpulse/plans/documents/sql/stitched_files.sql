SELECT bucket_name, filename,
       regexp_replace(coalesce(string_agg(block_text, ' ' ORDER BY pos) FILTER (block_type = 'LINE'), ''),
                      '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS stitched,
       bool_or(block_type = 'LINE' AND block_text IS NULL) AS has_null_line
FROM (SELECT DISTINCT * FROM ocr_blocks)
GROUP BY ALL
