-- The executive summary of the last twelve months.
SELECT month, total_encounters, avg_quality, avg_tat, completion_rate, telehealth_pct,
    encounter_growth_pct,
    CASE WHEN avg_quality >= 0.88 THEN 'good' WHEN avg_quality < 0.85 THEN 'bad' END
        AS quality_band,
    (total_encounters - min(total_encounters) OVER ())
        / nullif(max(total_encounters) OVER () - min(total_encounters) OVER (), 0)
        AS volume_position
FROM (FROM {publish_kpi_tables} ORDER BY month DESC LIMIT 12)
