SELECT url, headline, count(DISTINCT page_id) AS snapshots, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       score
FROM ${page_headlines} JOIN news_pages USING (page_id)
GROUP BY ALL
