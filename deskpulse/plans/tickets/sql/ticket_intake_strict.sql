SELECT request_id, if(error IS NULL, 200, 500) AS status_code, error, ticket_id, customer_name, issue, priority
FROM (SELECT request_id, error FROM ${checked_tickets} WHERE route = 'portal')
LEFT JOIN ${ticket_table_load} USING (request_id)
