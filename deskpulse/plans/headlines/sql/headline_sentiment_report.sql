SELECT request_id, company, 'Success' AS status, count(slot)::INT AS headline_count,
       coalesce(list({'headline': headline, 'score': score} ORDER BY slot) FILTER (slot IS NOT NULL), []) AS results
FROM ${reported_headlines}
GROUP BY request_id, company
