-- Compliance on cleaned visits, against the department's rounded mean.
WITH cleaned AS {clean_encounters}, described AS {described_providers}
SELECT provider_id, name, specialty, department, total_notes, own / 10 AS sla_compliance_pct,
    avg_tat, target_tat, round(department_mean) / 10 AS dept_avg_compliance,
    if(own + 100 < round(department_mean), 'Below Dept Avg', 'Meets Standard') AS compliance_flag
FROM (WITH encounters AS (FROM cleaned), providers AS (FROM described) FROM {provider_timeliness})
