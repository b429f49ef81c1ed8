-- Each provider's figures, composite score and rank in the specialty.
WITH totals AS (
    SELECT provider_id, count(*) AS n, count(DISTINCT patient_id) AS patients,
        round(1000 * sum(q) / count(*)) AS thousandths, round(10 * sum(tat) / count(*)) AS tenths,
        round(1000 * count(*) FILTER (notes_status = 'Completed') / count(*)) AS per_mille
    FROM {measured_encounters}
    GROUP BY provider_id
)
SELECT provider_id, name, specialty, department, n AS total_encounters,
    thousandths / 1000 AS avg_quality, tenths / 10 AS avg_tat, per_mille / 10 AS completion_rate,
    patients AS unique_patients,
    round((40 * thousandths + 25 * (1200 - least(tenths, 1200)) + 30 * per_mille) / 100) / 1000
        AS composite_score,
    (rank() OVER (PARTITION BY specialty ORDER BY composite_score DESC))::INT AS rank_in_specialty
FROM totals JOIN providers USING (provider_id)
