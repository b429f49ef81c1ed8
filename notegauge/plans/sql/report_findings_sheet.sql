-- The four standing analyses on cleaned visits, by method and effect.
WITH cleaned AS {clean_encounters}, worded AS {statistical_findings}
SELECT sheet_row, analysis, method, found.key_metric, found.p_value, outcome, flagged_encounters,
    r_squared, CASE WHEN found.significant THEN 'good' END AS significance_band,
    coalesce(interpretation, sentence, 'The data is too sparse or uniform for this test.')
        AS interpretation
FROM (
    WITH encounters AS (FROM cleaned)
    SELECT 1 AS sheet_row, 'Telehealth vs In-Person Quality' AS analysis,
        'Two-sample t-test' AS method, cohens_d AS key_metric, p_value, significant,
        effect_size AS outcome
    FROM {telehealth_quality_ttest}
    UNION ALL BY NAME
    SELECT 2 AS sheet_row, 'TAT Anomaly Detection' AS analysis,
        'Z-score (threshold=2 SD)' AS method, anomaly_rate_pct AS key_metric,
        zscore_anomalies AS flagged_encounters,
        printf('%d of %d notes (%.1f%%) lie over two deviations from their provider''s turnaround.',
            zscore_anomalies, total_analyzed, anomaly_rate_pct) AS sentence
    FROM {turnaround_outlier_rates}
    WHERE scope = 'overall'
    UNION ALL BY NAME
    SELECT 3 AS sheet_row, 'Quality Trend Over Time' AS analysis, 'Linear regression' AS method,
        slope AS key_metric, p_value, significant, direction AS outcome, r_squared
    FROM {quality_trend_regression}
    UNION ALL BY NAME
    SELECT 4 AS sheet_row, 'Scribe Experience vs Quality' AS analysis,
        'Pearson correlation' AS method, pearson_r AS key_metric, p_value, significant,
        strength AS outcome
    FROM {scribe_experience_correlation}
) found JOIN worded ON test = replace(analysis, 'Over Time', 'Regression')
