WITH picked AS (
    SELECT response_id, kind, try_cast(body AS JSON) AS doc,
           CASE WHEN kind = 'answer' THEN json_extract(doc, '$.output.message.content[0].text') END AS said,
           CASE WHEN kind = 'sentiment' THEN json_extract(doc, '$.Sentiment') END AS felt,
           CASE WHEN kind = 'sentiment' THEN json_extract(doc, '$.SentimentScore') END AS chances,
           CASE WHEN kind = 'anomaly' THEN json_extract(doc, '$.scores[0].score') END AS scored
    FROM (SELECT DISTINCT * FROM model_responses) WHERE kind IN ('answer', 'sentiment', 'anomaly')
), typed AS (
    -- Only the JSON text of a number, which has no quotes, casts to a double.
    SELECT response_id, kind,
           CASE WHEN json_type(said) = 'VARCHAR' THEN said ->> '$' END AS answer,
           CASE WHEN json_type(felt) = 'VARCHAR' THEN felt ->> '$' END AS sentiment,
           try_cast(json_extract(chances, '$.Positive')::VARCHAR AS DOUBLE) AS positive,
           try_cast(json_extract(chances, '$.Negative')::VARCHAR AS DOUBLE) AS negative,
           try_cast(json_extract(chances, '$.Neutral')::VARCHAR AS DOUBLE) AS neutral,
           try_cast(json_extract(chances, '$.Mixed')::VARCHAR AS DOUBLE) AS mixed,
           try_cast(scored::VARCHAR AS DOUBLE) AS score
    FROM picked
)
SELECT response_id, kind, coalesce(answer, sentiment, score::VARCHAR) IS NOT NULL AS usable,
     * EXCLUDE (response_id, kind)
FROM typed
