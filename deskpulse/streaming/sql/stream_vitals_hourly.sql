SELECT athlete_id, date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
       avg(hr) AS mean_hr, max(hr) AS max_hr, avg(pace) AS mean_pace
FROM ${vitals_writes} SEMI JOIN ${stream_message_dedup} USING (seq)
GROUP BY ALL
