WITH deliveries AS (
    SELECT *, epoch_us(max(sent_at) OVER (PARTITION BY queue_name ORDER BY seq)) - epoch_us(sent_at) AS behind,
           seq > min(seq) OVER (PARTITION BY message_id) AS repeated
    FROM telemetry_messages
)
SELECT queue_name, sent_at::DATE AS sent_date, count(*) AS deliveries, count(*) FILTER (repeated) AS redeliveries,
       count(*) FILTER (behind > 60000000) AS over_minute, count(*) FILTER (behind > 3600000000) AS over_hour,
       max(behind) AS max_lag_micros
FROM deliveries
GROUP BY ALL
