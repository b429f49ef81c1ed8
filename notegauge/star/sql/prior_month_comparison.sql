-- Each calendar month against the one before.
WITH months AS (
    SELECT month, count(encounter_id) AS total_encounters,
        avg(round(1e4 * note_quality_score)) / 1e4 AS avg_quality
    FROM (SELECT DISTINCT strftime(full_date, '%Y-%m') AS month FROM {dim_dates})
    LEFT JOIN {clean_encounters} USING (month)
    GROUP BY month
)
SELECT *,
    coalesce((total_encounters - lag(total_encounters) OVER calendar)
        / nullif(lag(total_encounters) OVER calendar, 0), 0) AS mom_growth,
    coalesce(avg_quality - lag(avg_quality) OVER calendar, avg_quality,
        -lag(avg_quality) OVER calendar) AS quality_vs_prior
FROM months
WINDOW calendar AS (ORDER BY month)
