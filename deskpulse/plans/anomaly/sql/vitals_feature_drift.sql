WITH training AS (
    UNPIVOT (SELECT hr, pace FROM vitals_history WHERE isfinite(hr) AND isfinite(pace))
    ON hr, pace INTO NAME feature VALUE x
), daily AS (
    UNPIVOT (SELECT sent_at::DATE AS sent_date, hr, pace FROM ${new_readings})
    ON hr, pace INTO NAME feature VALUE x
), pooled AS (
    SELECT sent_date, feature, x, 1 AS is_new FROM daily
    UNION ALL
    SELECT sent_date, feature, x, 0 FROM training JOIN (SELECT DISTINCT sent_date, feature FROM daily) USING (feature)
), shares AS (
    SELECT sent_date, feature, is_new,
           sum(is_new) OVER up_to / sum(is_new) OVER whole
               - sum(1 - is_new) OVER up_to / nullif(sum(1 - is_new) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY sent_date, feature), up_to AS (PARTITION BY sent_date, feature ORDER BY x)
)
SELECT sent_date, feature, count(*) FILTER (is_new = 1) AS readings, count(*) FILTER (is_new = 0) AS training_rows,
       max(abs(gap)) AS distance
FROM shares
GROUP BY ALL
