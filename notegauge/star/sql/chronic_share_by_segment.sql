-- The share of chronic visits by age group and insurance.
SELECT age_group, insurance_type, count(*) AS total_encounters,
    count(*) FILTER (diagnosis_code IN (SELECT icd_code FROM diagnoses WHERE category = 'Chronic'))
        AS chronic_encounters,
    chronic_encounters / total_encounters AS chronic_ratio
FROM {kept_encounters} LEFT JOIN {dim_patients} USING (patient_id)
GROUP BY age_group, insurance_type
