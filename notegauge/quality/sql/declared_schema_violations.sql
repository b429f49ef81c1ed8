-- Rows that break each declared rule.
SELECT 'encounters' AS table_name, 'encounter_id' AS column_name, 'primary_key' AS rule,
    count(*) - count(DISTINCT encounter_id) AS violations FROM encounters
UNION ALL SELECT 'patients', 'patient_id', 'primary_key',
    count(*) - count(DISTINCT patient_id) FROM patients
UNION ALL SELECT 'providers', 'provider_id', 'primary_key',
    count(*) - count(DISTINCT provider_id) FROM providers
UNION ALL SELECT 'scribes', 'scribe_id', 'primary_key',
    count(*) - count(DISTINCT scribe_id) FROM scribes
UNION ALL SELECT 'diagnoses', 'diagnosis_id', 'primary_key',
    count(*) - count(DISTINCT diagnosis_id) FROM diagnoses
UNION ALL SELECT 'scribe_activity', 'activity_id', 'primary_key',
    count(*) - count(DISTINCT activity_id) FROM scribe_activity
UNION ALL SELECT 'quality_audit_log', 'audit_id', 'primary_key',
    count(*) - count(DISTINCT audit_id) FROM quality_audit_log
UNION ALL SELECT 'patients', 'name', 'not_null', count(*) - count(name) FROM patients
UNION ALL SELECT 'providers', 'name', 'not_null', count(*) - count(name) FROM providers
UNION ALL SELECT 'scribes', 'name', 'not_null', count(*) - count(name) FROM scribes
UNION ALL SELECT 'encounters', 'note_quality_score', 'range', count(*)
    FROM encounters WHERE note_quality_score NOT BETWEEN 0 AND 1
UNION ALL SELECT 'patients', 'gender', 'domain', count(*)
    FROM patients WHERE gender NOT IN ('Male', 'Female')
UNION ALL SELECT 'patients', 'insurance_type', 'domain', count(*)
    FROM patients WHERE insurance_type NOT IN ('Private', 'Medicare', 'Medicaid', 'Uninsured')
UNION ALL SELECT 'scribes', 'shift', 'domain', count(*)
    FROM scribes WHERE shift NOT IN ('Morning', 'Afternoon', 'Evening')
UNION ALL SELECT 'diagnoses', 'category', 'domain', count(*)
    FROM diagnoses WHERE category NOT IN ('Chronic', 'Acute', 'Preventive')
UNION ALL SELECT 'encounters', 'encounter_type', 'domain', count(*)
    FROM encounters WHERE encounter_type NOT IN ('In-Person', 'Telehealth')
UNION ALL SELECT 'encounters', 'notes_status', 'domain', count(*)
    FROM encounters WHERE notes_status NOT IN ('Draft', 'Completed', 'Reviewed', 'Pending')
