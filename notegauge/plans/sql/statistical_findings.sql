-- The four standing analyses on cleaned visits.
WITH cleaned AS {clean_encounters}
SELECT test, key_metric, p_value, significant,
    CASE WHEN significant IS NOT NULL THEN coalesce(
        printf('%s %s significant (p = %.4f).', subject, if(significant, 'is', 'is not'), p_value),
        'The data is too sparse or uniform for this test.') END AS interpretation
FROM (
    WITH encounters AS (FROM cleaned)
    SELECT 'Telehealth vs In-Person Quality' AS test, t_statistic AS key_metric,
        p_value, significant,
        printf('The %s difference in quality between telehealth and in-person notes (d = %.4f)',
            effect_size, cohens_d + 0.0) AS subject
    FROM {telehealth_quality_ttest}
    UNION ALL
    SELECT 'TAT Anomaly Detection', anomaly_rate_pct, NULL, NULL, NULL
    FROM {turnaround_outlier_rates}
    WHERE scope = 'overall'
    UNION ALL
    SELECT 'Quality Trend Regression', slope, p_value, significant,
        printf('The %s trend in quality of %.6f a month', direction, slope + 0.0)
    FROM {quality_trend_regression}
    UNION ALL
    SELECT 'Scribe Experience vs Quality', pearson_r, p_value, significant,
        printf('The %s %s link between scribe experience and quality (r = %.4f)',
            strength, direction, pearson_r + 0.0)
    FROM {scribe_experience_correlation}
)
