-- The medication lines of conformed encounters and patients.
SELECT prescription_id, encounter_id, patient_id, description[:80] AS medication_name,
    'Standard dose' AS dosage, {utc_start}::DATE AS prescribed_date
FROM (
    SELECT m.*, encounter_id, row_number() OVER (ORDER BY line_no) AS prescription_id
    FROM source_medications m JOIN {conform_encounters} USING (encounter_uid)
) JOIN {conform_patients} USING (patient_uid)
