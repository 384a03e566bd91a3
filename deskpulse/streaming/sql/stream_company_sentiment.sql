SELECT company, count(DISTINCT request_id) AS requests, count(slot) AS headlines,
       coalesce(sum(score), 0)::BIGINT AS score_sum, avg(score) AS mean_score, max(received_at) AS last_request_at
FROM ${reported_headlines}
WHERE company IS NOT NULL
GROUP BY company
