-- The number of rows in each published table.
SELECT output_name, row_count::BIGINT AS row_count FROM (VALUES
    ('cleaned_encounters', (SELECT count(*) FROM {kept_encounters})),
    ('cleaning_report', 6),
    ('kpi_monthly', (SELECT count(*) FROM {publish_kpi_tables})),
    ('kpi_provider_scorecard', (SELECT count(*) FROM {cleaned_scorecard})),
    ('kpi_scribe_leaderboard', (SELECT count(DISTINCT scribe_id) FROM scribe_activity)),
    ('kpi_daily_trends', (SELECT count(DISTINCT encounter_date::DATE) FROM encounters)),
    ('statistical_findings', 4),
    ('dim_dates', (SELECT count(*) FROM {dim_dates})),
    ('dim_providers', (SELECT count(*) FROM providers)),
    ('dim_patients', (SELECT count(*) FROM patients)),
    ('dim_diagnoses', (SELECT count(*) FROM diagnoses)),
    ('dim_scribes', (SELECT count(*) FROM scribes)),
    ('fact_encounters', (SELECT count(*) FROM {kept_encounters})),
    ('fact_scribe_activity', (SELECT count(*) FROM scribe_activity))
) outputs(output_name, row_count)
