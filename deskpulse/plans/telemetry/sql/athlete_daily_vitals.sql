SELECT athlete_id, reading_time::DATE AS reading_date, count(*) AS readings,
       min(hr) AS min_hr, max(hr) AS max_hr, avg(hr) AS mean_hr, avg(pace) AS mean_pace
FROM ${vitals_history_merge}
WHERE reading_time IS NOT NULL AND isfinite(hr) AND isfinite(pace)
GROUP BY ALL
