-- General practice visits of 2024 by type and by diagnosis category.
WITH chosen AS (
    FROM {tidy_encounters} JOIN providers USING (provider_id)
    WHERE specialty = 'General Practice' AND year(encounter_date) = 2024
)
SELECT dimension, label, count(*) AS encounter_count
FROM (
    SELECT 'encounter_type' AS dimension, encounter_type AS label FROM chosen
    UNION ALL
    SELECT 'diagnosis_category', category FROM chosen JOIN diagnoses ON diagnosis_code = icd_code
)
WHERE label IS NOT NULL
GROUP BY dimension, label
