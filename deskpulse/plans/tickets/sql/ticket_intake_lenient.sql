SELECT request_id, if(ticket_id IS NULL, 500, 200) AS status_code, ticket_id, customer_name, issue_description, status
FROM (SELECT DISTINCT request_id FROM api_requests WHERE route = 'ticket')
LEFT JOIN ${ticket_table_load} USING (request_id)
