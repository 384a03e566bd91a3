SELECT athlete_id, row_number() OVER (PARTITION BY athlete_id ORDER BY reading_ts DESC)::INT AS recency,
       reading_ts, hr, pace
FROM ${vitals_history_merge}
QUALIFY recency <= 5
