SELECT at_hour,
       count(*) FILTER (at_hour < sent_at + INTERVAL 1 DAY AND coalesce(decided_at > at_hour, true)) AS main_depth,
       count(*) FILTER (state = 'dead' AND decided_at <= at_hour) AS dead_depth
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR) AS hours(at_hour)
LEFT JOIN (SELECT * FROM ${ticket_queue_lifecycle} WHERE state <> 'refused')
    ON sent_at <= at_hour AND at_hour < sent_at + INTERVAL 14 DAY
GROUP BY at_hour
