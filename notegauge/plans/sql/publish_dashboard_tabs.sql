-- Every point that the dashboard plots when it opens.
WITH months AS MATERIALIZED (FROM {publish_kpi_tables} ORDER BY month DESC LIMIT 12),
days AS MATERIALIZED (FROM {daily_trends} ORDER BY day DESC LIMIT 90),
opening AS MATERIALIZED (FROM {tidy_encounters} WHERE encounter_date IS NOT NULL)
SELECT unnest(['monthly_encounters', 'monthly_quality_pct', 'monthly_tat']) AS series,
    month AS label, unnest([total_encounters, 100 * avg_quality, avg_tat]) AS value,
    NULL::VARCHAR AS marker
FROM months
UNION ALL
SELECT unnest(['daily_quality', 'daily_tat', 'rolling_7d_quality', 'rolling_7d_tat']), day::VARCHAR,
    unnest([avg_quality, avg_tat, rolling_7d_quality, rolling_7d_tat]), anomaly_flag
FROM days
UNION ALL
SELECT 'provider_score', provider_id::VARCHAR, composite_score, specialty FROM {provider_sheet_bands}
UNION ALL
SELECT 'scribe_quality', scribe_id::VARCHAR, avg_quality, performance_tier FROM {active_scribe_tiers}
UNION ALL
SELECT 'p_value', test, p_value, NULL FROM {statistical_findings}
UNION ALL
SELECT 'encounter_type', encounter_type, count(*), NULL
FROM opening WHERE encounter_type IS NOT NULL GROUP BY encounter_type
UNION ALL
SELECT 'diagnosis_category', category, count(*), NULL
FROM opening JOIN diagnoses ON diagnosis_code = icd_code WHERE category IS NOT NULL GROUP BY category
