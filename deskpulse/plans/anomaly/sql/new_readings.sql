-- The readings that get scored: the first write of each key that was not stored before.
SELECT * FROM ${vitals_writes} ANTI JOIN vitals_history USING (athlete_id, reading_ts)
QUALIFY row_number() OVER (PARTITION BY athlete_id, reading_ts ORDER BY seq) = 1
