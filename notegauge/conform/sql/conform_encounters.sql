-- The distinct exported visits of known people, numbered latest first.
SELECT
    1000 + row_number() OVER (ORDER BY started_at DESC NULLS LAST, encounter_uid) AS encounter_id,
    encounter_uid, patient_id, provider_id, started_at AS encounter_date,
    if(lower(encounter_class) IN ('virtual', 'telehealth', 'phone'), 'Telehealth', 'In-Person')
        AS encounter_type,
    CASE encounter_class WHEN 'wellness' THEN '99395' WHEN 'ambulatory' THEN '99214'
        WHEN 'urgentcare' THEN '99214' WHEN 'inpatient' THEN '99223' WHEN 'emergency' THEN '99285'
        ELSE '99213' END AS procedure_code
FROM (SELECT DISTINCT * FROM {read_source_encounters})
JOIN {conform_patients} USING (patient_uid)
JOIN {conform_providers} USING (provider_uid)
