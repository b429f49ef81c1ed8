-- Per documentation table: its rows, distinct rows and keys, and the nulls of each column.
WITH profiles AS (
    SELECT 'encounters' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(DISTINCT encounter_id) AS distinct_keys, count(*) - count(COLUMNS(*)) AS '\0'
    FROM encounters t
    UNION ALL BY NAME
    SELECT 'patients' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(DISTINCT patient_id) AS distinct_keys, count(*) - count(COLUMNS(*)) AS '\0'
    FROM patients t
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(DISTINCT provider_id) AS distinct_keys, count(*) - count(COLUMNS(*)) AS '\0'
    FROM providers t
    UNION ALL BY NAME
    SELECT 'scribes' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(DISTINCT scribe_id) AS distinct_keys, count(*) - count(COLUMNS(*)) AS '\0'
    FROM scribes t
    UNION ALL BY NAME
    SELECT 'diagnoses' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows,
        count(DISTINCT diagnosis_id) AS distinct_keys, count(*) - count(COLUMNS(*)) AS '\0'
    FROM diagnoses t
    UNION ALL BY NAME
    SELECT 'scribe_activity' AS table_name, count(*) AS total_rows,
        count(DISTINCT t) AS distinct_rows, count(DISTINCT activity_id) AS distinct_keys,
        count(*) - count(COLUMNS(*)) AS '\0'
    FROM scribe_activity t
    UNION ALL BY NAME
    SELECT 'quality_audit_log' AS table_name, count(*) AS total_rows,
        count(DISTINCT t) AS distinct_rows, count(DISTINCT audit_id) AS distinct_keys,
        count(*) - count(COLUMNS(*)) AS '\0'
    FROM quality_audit_log t
)
UNPIVOT profiles
ON COLUMNS(* EXCLUDE (table_name, total_rows, distinct_rows, distinct_keys))
INTO NAME column_name VALUE null_count
