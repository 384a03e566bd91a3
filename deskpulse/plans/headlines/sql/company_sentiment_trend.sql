WITH daily AS (
    SELECT company, received_at::DATE AS request_date, count(*) AS headlines, sum(score)::BIGINT AS score_sum
    FROM ${reported_headlines} WHERE company IS NOT NULL AND slot IS NOT NULL GROUP BY ALL
)
SELECT *, score_sum / headlines AS mean_score,
       sum(score_sum) OVER trailing_week / sum(headlines) OVER trailing_week AS week_mean_score,
       rank() OVER (PARTITION BY request_date ORDER BY score_sum / headlines DESC) AS day_rank
FROM daily
WINDOW trailing_week AS (PARTITION BY company ORDER BY request_date RANGE INTERVAL 6 DAY PRECEDING)
