-- One row per request and headline; a request without headlines has one row with nulls.
SELECT request_id, received_at, company, slot, headline, score
FROM ${search_page_lookup}
JOIN (SELECT DISTINCT request_id, received_at FROM api_requests) USING (request_id)
LEFT JOIN (SELECT * FROM ${page_headlines} WHERE slot <= 5) USING (page_id)
