-- Every finished visit of a known patient with the gap to the next one.
WITH followed AS (
    SELECT encounter_id, patient_id, name AS patient_name, encounter_date, diagnosis_code,
        lead(encounter_date) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)
            AS next_visit_date
    FROM encounters JOIN patients USING (patient_id)
    WHERE encounter_date IS NOT NULL AND notes_status IN ('Completed', 'Reviewed')
)
SELECT encounter_id, patient_id, patient_name, encounter_date, next_visit_date,
    ((epoch_us(next_visit_date) - epoch_us(encounter_date) + 43200000000) // 86400000000)::INT
        AS days_to_next,
    description AS diagnosis, category AS diagnosis_category,
    CASE WHEN days_to_next BETWEEN 61 AND 90 THEN 'LOW RISK: 60-90 day gap'
        WHEN days_to_next > 90 THEN if(category = 'Chronic',
            'HIGH RISK: Chronic patient, 90+ day gap', 'MEDIUM RISK: 90+ day gap') END AS risk_level
FROM followed LEFT JOIN diagnoses ON diagnosis_code = icd_code
