SELECT bucket_name, created_at::DATE AS created_date, count(*) AS files,
       count(*) FILTER (sentiment IS NULL) AS unreadable,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive, count(*) FILTER (sentiment = 'NEGATIVE') AS negative,
       count(*) FILTER (sentiment = 'NEUTRAL') AS neutral, count(*) FILTER (sentiment = 'MIXED') AS mixed,
       avg((sentiment = 'POSITIVE')::INT - (sentiment = 'NEGATIVE')::INT) AS net_sentiment
FROM ${classified_feedback}
GROUP BY ALL
