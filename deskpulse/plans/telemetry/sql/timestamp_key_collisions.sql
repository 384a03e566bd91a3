SELECT athlete_id, reading_time, count(*) AS spellings, min(reading_ts) AS first_spelling,
       max(reading_ts) AS last_spelling, count(DISTINCT (hr, pace)) > 1 AS values_differ
FROM ${vitals_history_merge}
WHERE reading_time IS NOT NULL
GROUP BY athlete_id, reading_time
HAVING spellings > 1
