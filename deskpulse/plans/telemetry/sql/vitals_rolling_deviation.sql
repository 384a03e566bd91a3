SELECT athlete_id, reading_ts, hr, count(hr) OVER earlier::INT AS baseline_count,
       avg(hr) OVER earlier AS baseline_hr, hr - baseline_hr AS deviation
FROM ${vitals_history_merge}
WHERE reading_time IS NOT NULL AND isfinite(hr)
WINDOW earlier AS (PARTITION BY athlete_id ORDER BY reading_time, reading_ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
