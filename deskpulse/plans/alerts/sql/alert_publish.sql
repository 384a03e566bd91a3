SELECT request_id, if(topic IS NULL, 500, 200) AS status_code, topic, subject, message, message_id
FROM (SELECT DISTINCT request_id FROM api_requests WHERE route = 'alert')
LEFT JOIN (SELECT * FROM ${checked_alerts} WHERE error IS NULL) USING (request_id)
