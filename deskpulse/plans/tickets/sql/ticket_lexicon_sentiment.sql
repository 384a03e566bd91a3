WITH issues AS (
    SELECT request_id, route, CASE WHEN json_type(doc, '$.issue') = 'VARCHAR' THEN lower(doc ->> 'issue') END AS issue
    FROM ${checked_tickets} WHERE error IS NULL
)
SELECT request_id, route,
       (SELECT sum(contains(issue, term)::INT) FROM ${lexicon_terms} WHERE polarity = 1)::INT AS positive_terms,
       (SELECT sum(contains(issue, term)::INT) FROM ${lexicon_terms} WHERE polarity = -1)::INT AS negative_terms,
       (SELECT sum(contains(issue, term)::INT * polarity) FROM ${lexicon_terms})::INT AS score
FROM issues
