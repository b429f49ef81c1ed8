-- The headline figures of each month.
SELECT month, count(*) AS total_encounters,
    round(10 * sum(tat) / count(*)) / 10 AS avg_tat,
    round(1000 * sum(q) / count(*)) / 1000 AS avg_quality,
    round(1000 * count(*) FILTER (notes_status = 'Completed') / count(*)) / 10
        AS completion_rate_pct,
    round(1000 * count(*) FILTER (encounter_type = 'Telehealth') / count(*)) / 10 AS telehealth_pct,
    count(DISTINCT patient_id) AS unique_patients, count(DISTINCT provider_id) AS unique_providers
FROM {measured_encounters}
WHERE month IS NOT NULL
GROUP BY month
