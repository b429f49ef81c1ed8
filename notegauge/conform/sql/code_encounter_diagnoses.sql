-- The first diagnosis named in each visit's last condition, reason or description.
WITH last_conditions AS (
    SELECT DISTINCT ON (encounter_uid) encounter_uid, description AS noted
    FROM source_conditions
    ORDER BY line_no DESC
), texts AS (
    SELECT DISTINCT encounter_uid, lower(coalesce(noted, reason_description, description)) AS text,
        CASE WHEN noted IS NOT NULL THEN 'condition'
            WHEN reason_description IS NOT NULL THEN 'reason'
            WHEN description IS NOT NULL THEN 'description' END AS text_source
    FROM source_encounters LEFT JOIN last_conditions USING (encounter_uid)
)
SELECT encounter_uid, text_source,
    coalesce(arg_min(icd_code, diagnosis_id), 'Z00') AS diagnosis_code
FROM texts LEFT JOIN diagnoses ON contains(text, lower(description))
GROUP BY encounter_uid, text_source
