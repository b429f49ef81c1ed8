-- Every broken foreign key, once per row and column.
SELECT *, if(missing_id IS NULL, 'null', 'unknown') AS reason FROM (
    SELECT 'encounters' AS table_name, encounter_id AS row_id, 'patient_id' AS column_name,
        patient_id AS missing_id
    FROM encounters ANTI JOIN patients USING (patient_id)
    UNION SELECT 'encounters', encounter_id, 'provider_id', provider_id
    FROM encounters ANTI JOIN providers USING (provider_id)
    UNION SELECT 'scribe_activity', activity_id, 'scribe_id', scribe_id
    FROM scribe_activity ANTI JOIN scribes USING (scribe_id)
    UNION SELECT 'scribe_activity', activity_id, 'encounter_id', encounter_id
    FROM scribe_activity ANTI JOIN encounters USING (encounter_id)
    UNION SELECT 'quality_audit_log', audit_id, 'encounter_id', encounter_id
    FROM quality_audit_log ANTI JOIN encounters USING (encounter_id)
)
