-- What became of every row of the export.
SELECT 'patients' AS table_name, count(*) AS rows_read, 0::BIGINT AS rows_repeated,
    0::BIGINT AS rows_rejected, count(*) AS rows_written
FROM source_patients
UNION ALL
SELECT 'providers', count(*), 0, 0, count(*) FROM source_providers
UNION ALL
SELECT 'encounters', count(*), count(*) - count(DISTINCT encounter_uid),
    count(DISTINCT encounter_uid) FILTER (encounter_id IS NULL), count(DISTINCT encounter_id)
FROM source_encounters LEFT JOIN {conform_encounters} USING (encounter_uid)
UNION ALL
SELECT 'prescriptions', (SELECT count(*) FROM source_medications), 0,
    (SELECT count(*) FROM source_medications) - count(*), count(*)
FROM {conform_prescriptions}
