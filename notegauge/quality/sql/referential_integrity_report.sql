-- Rows whose foreign key matches nothing once repeated visits are dropped.
WITH kept AS {kept_encounters}
SELECT * FROM (
    SELECT 'encounters' AS table_name, 'patient_id' AS column_name, count(*) AS orphan_count
    FROM kept ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'encounters', 'provider_id', count(*) FROM kept ANTI JOIN providers USING (provider_id)
    UNION ALL
    SELECT 'scribe_activity', 'encounter_id', count(*)
    FROM scribe_activity ANTI JOIN kept USING (encounter_id)
) WHERE orphan_count > 0
