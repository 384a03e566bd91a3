SELECT customer_name,
       count(*) FILTER (route = 'ticket') AS api_tickets, count(*) FILTER (route = 'portal') AS portal_tickets,
       min(received_at) AS first_at, max(received_at) AS last_at,
       last(any_issue ORDER BY received_at, request_id) AS latest_issue
FROM ${checked_tickets}
WHERE error IS NULL AND customer_name IS NOT NULL
GROUP BY customer_name
