WITH marked AS (
    SELECT *, reading_time > lag(reading_time) OVER (PARTITION BY athlete_id ORDER BY reading_time)
                             + INTERVAL 1800 SECOND AS gap
    FROM ${vitals_history_merge} WHERE reading_time IS NOT NULL AND isfinite(hr) AND isfinite(pace)
), numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY athlete_id ORDER BY reading_time) AS workout FROM marked
)
SELECT athlete_id, min(reading_time) AS started_at, max(reading_time) AS ended_at, count(*) AS readings,
       avg(hr) AS mean_hr, max(hr) AS max_hr, avg(pace) AS mean_pace
FROM numbered
GROUP BY athlete_id, workout
