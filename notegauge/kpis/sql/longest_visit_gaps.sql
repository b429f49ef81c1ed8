-- The fifty longest gaps.
SELECT * FROM {visit_gaps}
WHERE risk_level IS NOT NULL
ORDER BY days_to_next DESC, patient_id, encounter_date, encounter_id
LIMIT 50
