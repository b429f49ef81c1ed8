-- The line of rounded mean quality on experience, with its ends.
SELECT count(*) AS scribe_count,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope, avg(y) - slope * avg(x) AS intercept,
    min(x) AS x_min, intercept + slope * x_min AS y_at_min,
    max(x) AS x_max, intercept + slope * x_max AS y_at_max
FROM (
    SELECT experience_months AS x, avg_quality AS y
    FROM scribes JOIN {scribe_workloads} USING (scribe_id)
)
WHERE x IS NOT NULL AND y IS NOT NULL
