-- Patients with their age on 2025-06-30.
SELECT patient_id, name, gender, insurance_type,
    trunc((DATE '2025-06-30' - date_of_birth) / 365.25)::INT AS age,
    CASE WHEN age BETWEEN 1 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 40 THEN '18-40'
        WHEN age BETWEEN 41 AND 65 THEN '41-65' WHEN age BETWEEN 66 AND 120 THEN '65+' END
        AS age_group,
    city, state
FROM patients
