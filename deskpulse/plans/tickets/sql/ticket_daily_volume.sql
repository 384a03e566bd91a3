SELECT received_at::DATE AS ticket_date, route, priority,
       count(*) AS tickets, count(DISTINCT customer_name) AS customers
FROM ${ticket_table_load}
GROUP BY ALL
