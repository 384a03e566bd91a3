WITH labels AS (SELECT ['POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED'] AS names),
pairs AS (SELECT label, unnest(names) AS sentiment FROM (SELECT names, unnest(names) AS label FROM labels)),
counted AS (
    SELECT label, sentiment, count(object_id) AS files
    FROM pairs LEFT JOIN ${classified_feedback} USING (label, sentiment) GROUP BY ALL
)
SELECT *, files / nullif(sum(files) OVER (PARTITION BY label), 0) AS label_share,
       files / nullif(sum(files) OVER (PARTITION BY sentiment), 0) AS sentiment_share
FROM counted
