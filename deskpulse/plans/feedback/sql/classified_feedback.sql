-- Each file with the word rule's verdict, which is null if the file is unreadable.
WITH counted AS (
    SELECT * EXCLUDE (content),
           (SELECT sum(contains(lowered, term)::INT) FROM ${lexicon_terms} WHERE polarity = 1 AND term <> 'ai') AS p,
           (SELECT sum(contains(lowered, term)::INT) FROM ${lexicon_terms} WHERE polarity = -1) AS n
    FROM (SELECT *, octet_length(content) AS size_bytes, lower(try(decode(content))) AS lowered FROM feedback_objects)
)
SELECT *, (p + n + 2 * p * n)::DOUBLE + 0.5 AS total,
       CASE WHEN p > 0 AND n > 0 THEN 'MIXED' WHEN p > 0 THEN 'POSITIVE' WHEN n > 0 THEN 'NEGATIVE'
            WHEN lowered IS NOT NULL THEN 'NEUTRAL' END AS sentiment,
       p / total AS positive, n / total AS negative, 2 * p * n / total AS mixed, 0.5 / total AS neutral
FROM counted
