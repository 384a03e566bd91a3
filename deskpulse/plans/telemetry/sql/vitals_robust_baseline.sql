WITH RECURSIVE clipped(athlete_id, readings, passes, rates) AS (
    SELECT athlete_id, count(*), 0, list(hr) FROM ${vitals_history_merge} WHERE isfinite(hr) GROUP BY athlete_id
    UNION ALL
    SELECT athlete_id, readings, passes + 1, [hr FOR hr IN rates IF abs(hr - mean) <= reach + 1e-9] AS remaining
    FROM (SELECT *, list_avg(rates) AS mean, 3 * list_stddev_pop(rates) AS reach FROM clipped)
    WHERE len(remaining) < len(rates)
)
SELECT athlete_id, readings, len(rates) AS kept, passes AS rounds, list_avg(rates) AS mean_hr,
       list_stddev_pop(rates) AS stddev_hr, list_min(rates) AS min_hr, list_max(rates) AS max_hr
FROM clipped
QUALIFY passes = max(passes) OVER (PARTITION BY athlete_id)
