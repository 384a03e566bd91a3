SELECT message_id AS request_id,
     concat_ws('-', h[1:8], h[9:12], '5' || h[14:16], '8' || h[18:20], h[21:32]) AS ticket_id,
       expires_at - INTERVAL 14 DAY AS received_at, customer_name, issue, priority
FROM (SELECT *, sha1('redrive:' || message_id) AS h FROM ${dead_letter_review} WHERE diagnosis = 'valid')
