-- Pearson's r of experience and mean quality over the scribes.
WITH points AS (
    SELECT experience_months AS x, sum(round(100 * quality_score)) / count(*) AS y
    FROM scribes JOIN scribe_activity USING (scribe_id)
    WHERE experience_months IS NOT NULL AND quality_score IS NOT NULL
    GROUP BY scribe_id, experience_months
), fit AS (
    SELECT count(*) AS n, n - 2 AS freedom,
        if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 12), NULL) AS r,
        r * sqrt(freedom / nullif(1 - r * r, 0)) AS t
    FROM points
)
SELECT n AS scribe_count, round(r, 4) AS pearson_r, round(p, 4) AS p_value,
    ['weak', 'moderate', 'strong'][1 + (abs(r) >= 0.3)::INT + (abs(r) >= 0.7)::INT] AS strength,
    ['negative', 'positive'][1 + (r > 0)::INT] AS direction,
    coalesce(p < 0.05, false) AS significant
FROM (
    SELECT *, CASE WHEN r IS NOT NULL THEN if(n = 2, 1, coalesce({t_p_value}, 0)) END AS p FROM fit
)
