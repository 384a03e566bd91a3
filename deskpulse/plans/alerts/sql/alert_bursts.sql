WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY subject ORDER BY received_at)
         + INTERVAL 300 SECOND AS gap
    FROM ${checked_alerts} WHERE error IS NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY subject ORDER BY received_at) AS burst FROM marked
)
SELECT subject, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS alerts, min(request_id) AS first_request_id
FROM numbered
GROUP BY subject, burst
