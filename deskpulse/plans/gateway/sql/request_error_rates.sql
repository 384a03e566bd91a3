SELECT route, date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status_code = 200) AS succeeded,
       count(*) FILTER (status_code = 404) AS not_found,
       count(*) FILTER (status_code = 500) AS failed,
       (not_found + failed) / requests AS error_rate
FROM ${request_outcomes} JOIN (SELECT DISTINCT request_id, received_at FROM api_requests) USING (request_id)
GROUP BY route, hour_start
