-- The conformed visits by month and specialty, before and after cleaning, with their prescriptions.
WITH visits AS (
    SELECT *, encounter_id = min(encounter_id) OVER (
        PARTITION BY patient_id, provider_id, encounter_date::DATE) AS kept
    FROM {conform_encounters} JOIN {code_encounter_diagnoses} USING (encounter_uid)
), ordered AS (
    SELECT encounter_id, count(*) AS lines FROM {conform_prescriptions} GROUP BY encounter_id
)
SELECT strftime(encounter_date, '%Y-%m') AS month, specialty,
    count(*) AS loaded_encounters,
    count(*) FILTER (kept) AS kept_encounters,
    count(*) FILTER (kept AND encounter_type = 'Telehealth') AS telehealth_encounters,
    count(*) FILTER (kept AND diagnosis_code IN (
        SELECT icd_code FROM diagnoses WHERE category = 'Chronic')) AS chronic_encounters,
    count(DISTINCT patient_id) FILTER (kept) AS unique_patients,
    coalesce(sum(lines), 0)::BIGINT AS prescriptions,
    coalesce(sum(lines) FILTER (NOT kept), 0)::BIGINT AS orphaned_prescriptions
FROM visits JOIN {conform_providers} USING (provider_id) LEFT JOIN ordered USING (encounter_id)
GROUP BY month, specialty
