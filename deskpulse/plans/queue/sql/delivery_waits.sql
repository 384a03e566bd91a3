-- The values whose daily percentiles approx_delivery_latency estimates.
SELECT sent_at::DATE AS sent_date, epoch_us(decided_at) - epoch_us(sent_at) AS wait_micros
FROM ${ticket_queue_lifecycle}
WHERE state = 'delivered'
