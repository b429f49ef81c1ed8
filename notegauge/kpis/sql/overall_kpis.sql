-- The headline figures over all cleaned visits.
WITH cleaned AS {clean_encounters}
SELECT count(*) AS total_encounters,
    round(1000 * sum(q) / count(*)) / 1000 AS avg_quality,
    round(10 * sum(tat) / count(*)) / 10 AS avg_tat,
    round(1000 * count(*) FILTER (notes_status = 'Completed') / nullif(count(*), 0)) / 10
        AS completion_rate,
    round(1000 * count(*) FILTER (encounter_type = 'Telehealth') / nullif(count(*), 0)) / 10
        AS telehealth_pct,
    count(DISTINCT patient_id) AS unique_patients, count(DISTINCT provider_id) AS unique_providers
FROM (WITH encounters AS (FROM cleaned) FROM {measured_encounters})
