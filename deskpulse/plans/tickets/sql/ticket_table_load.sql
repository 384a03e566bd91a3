SELECT request_id, ticket_id, route, received_at, customer_name,
       CASE WHEN route = 'ticket' THEN any_issue END AS issue_description,
       CASE WHEN route = 'ticket' THEN 'Open' END AS status,
       CASE WHEN route = 'portal' THEN any_issue END AS issue,
       priority
FROM ${checked_tickets}
WHERE error IS NULL
