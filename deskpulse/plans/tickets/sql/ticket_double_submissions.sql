SELECT request_id, lag(request_id) OVER same AS previous_request_id,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER same) AS gap_micros
FROM ${checked_tickets}
WHERE error IS NULL AND customer_name IS NOT NULL AND any_issue IS NOT NULL
WINDOW same AS (PARTITION BY route, customer_name, any_issue ORDER BY received_at, request_id)
QUALIFY gap_micros <= 600000000
