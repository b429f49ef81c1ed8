-- Compliance of the providers whose specialty has a target.
WITH targeted AS (
    SELECT * EXCLUDE (own_target, target_tat) FROM {provider_targets} WHERE own_target IS NOT NULL
)
SELECT provider_id, name, specialty, department, total_notes, own / 10 AS sla_compliance_pct,
    avg_tat, target_tat, round(department_mean) / 10 AS dept_avg_compliance,
    if(own + 100 < department_mean, 'Below Dept Avg', 'Meets Standard') AS compliance_flag
FROM (WITH providers AS (FROM targeted) FROM {provider_timeliness})
