-- The line through the monthly quality means, in thousandths.
WITH points AS (
    SELECT (row_number() OVER (ORDER BY month) - 1)::HUGEINT AS x,
        round(1000 * avg_quality)::HUGEINT AS y
    FROM {monthly_executive_kpis}
), sums AS (
    SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, nullif(n * sum(x * x) - sx * sx, 0) AS xx,
        n * sum(x * y) - sx * sy AS xy, n * sum(y * y) - sy * sy AS yy, n - 2 AS freedom,
        sqrt(freedom * xy * xy / nullif(xx * yy - xy * xy, 0)) AS t
    FROM points
)
SELECT n AS months, round(1000 * xy / xx) / 1000000 AS slope,
    round(10 * (sy * xx - sx * xy) / (n * xx)) / 10000 AS intercept,
    round(10000 * xy * xy / (xx * greatest(yy, 1))) / 10000 AS r_squared, round(p, 4) AS p_value,
    CASE WHEN n > 1 THEN if(xy > 0, 'upward', 'downward') END AS direction, p < 0.05 AS significant
FROM (SELECT *, coalesce({t_p_value}, 1) AS p FROM sums)
