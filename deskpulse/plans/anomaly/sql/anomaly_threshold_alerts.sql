SELECT *, 'TACTICAL ALERT: Anomaly Detected! Score: ' || score AS alert_text FROM ${logged_scores} WHERE score > 2.0
