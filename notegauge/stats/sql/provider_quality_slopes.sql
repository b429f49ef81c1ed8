-- One line through the monthly quality means per provider.
WITH points AS (
    SELECT provider_id, avg(q) AS y,
        row_number() OVER (PARTITION BY provider_id ORDER BY month) - 1 AS x
    FROM {measured_encounters} SEMI JOIN providers USING (provider_id)
    WHERE month IS NOT NULL
    GROUP BY provider_id, month
), fits AS (
    SELECT provider_id, count(*) AS months,
        if(abs(regr_slope(y, x)) > 1e-12, regr_slope(y, x), 0) AS slope,
        regr_intercept(y, x) AS intercept, if(slope = 0, 0, regr_r2(y, x)) AS r_squared,
        months - 2 AS freedom,
        CASE WHEN slope < 0 AND r_squared <= 1 - 1e-9
            THEN sqrt(freedom * r_squared / (1 - r_squared)) END AS t
    FROM points
    GROUP BY provider_id
    HAVING months >= 3
)
SELECT * EXCLUDE (freedom, t), coalesce({t_p_value} < 0.05, false) AS declining FROM fits
