SELECT bucket_name, filename,
       count(*) FILTER (block_type = 'PAGE') AS pages,
       count(*) FILTER (block_type = 'LINE') AS lines,
       count(*) FILTER (block_type = 'WORD') AS words,
       count(*) FILTER (block_type = 'LINE' AND block_text IS NULL) AS null_lines,
       count(*) FILTER (block_type = 'LINE' AND regexp_full_match(block_text, '[\s\v\x85\p{Z}]*')) AS blank_lines,
       count(*) FILTER (block_type = 'LINE' AND isfinite(confidence) AND confidence < 80) AS doubtful_lines,
       avg(confidence) FILTER (block_type = 'LINE' AND isfinite(confidence)) AS mean_confidence
FROM (SELECT DISTINCT * FROM ocr_blocks)
GROUP BY ALL
