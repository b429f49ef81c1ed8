-- The core measures by specialty and month name, with totals.
SELECT ['cell', 'specialty', 'month', 'total'][1 + grouping(specialty, month_name)] AS grain,
    specialty, month_name, count(*) AS total_encounters,
    avg(round(1e4 * note_quality_score)) / 1e4 AS avg_quality,
    avg(round(1e4 * note_turnaround_minutes)) / 1e4 AS avg_tat,
    count(*) FILTER (note_turnaround_minutes <= coalesce(target_tat, 45)) / count(*) AS sla_ratio,
    count(*) FILTER (encounter_type = 'Telehealth') / count(*) AS telehealth_ratio,
    count(*) FILTER (notes_status = 'Completed') / count(*) AS completion_ratio,
    count(DISTINCT [patient_id]) AS unique_patients
FROM (
    SELECT *, monthname(encounter_date) AS month_name
    FROM {clean_encounters} LEFT JOIN {provider_targets} USING (provider_id)
)
GROUP BY CUBE (specialty, month_name)
HAVING count(*) > 0
