SELECT athlete_id, count(*) AS readings,
       CASE WHEN count(DISTINCT pace) > 1 THEN regr_slope(hr, pace) END AS slope,
       CASE WHEN count(DISTINCT pace) > 1 THEN regr_intercept(hr, pace) END AS intercept,
       CASE WHEN count(DISTINCT pace) > 1 AND count(DISTINCT hr) > 1 THEN corr(hr, pace) ** 2 END AS r_squared
FROM vitals_history
WHERE isfinite(hr) AND isfinite(pace)
GROUP BY athlete_id
