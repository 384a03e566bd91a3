WITH texts AS (SELECT DISTINCT headline FROM ${page_headlines}),
word_counts AS (
    SELECT word, count(DISTINCT headline) AS hits
    FROM (SELECT headline, unnest(regexp_extract_all(lower(headline), '[\p{L}\p{N}]+')) AS word FROM texts)
    GROUP BY word
)
SELECT term, polarity,
       (SELECT count(*) FROM texts WHERE contains(lower(headline), term)) AS substring_hits,
       coalesce((SELECT hits FROM word_counts WHERE word = term), 0) AS word_hits,
       (SELECT word FROM word_counts WHERE contains(word, term) AND word <> term ORDER BY hits DESC, word LIMIT 1)
           AS top_host_word
FROM ${lexicon_terms}
