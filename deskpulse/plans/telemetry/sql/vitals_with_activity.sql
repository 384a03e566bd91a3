SELECT reading.athlete_id, reading_ts, hr, pace, training_ts, activity, status
FROM ${vitals_history_merge} AS reading
LEFT JOIN ${training_entries} AS entry
    ON entry.athlete_id = reading.athlete_id
         AND training_time BETWEEN reading_time - INTERVAL 7200 SECOND AND reading_time
QUALIFY row_number() OVER (PARTITION BY reading.athlete_id, reading_ts
     ORDER BY training_time DESC, entry.last_seq DESC) = 1
