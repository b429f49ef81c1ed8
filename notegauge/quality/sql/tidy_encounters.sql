-- The kept encounters with a normal visit type and no impossible turnaround.
SELECT * REPLACE (
    CASE WHEN encounter_type IS NOT NULL THEN coalesce(array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
            regexp_replace(encounter_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
            '\pL+|\PL+')],
        ''), '') END AS encounter_type,
    CASE WHEN note_turnaround_minutes BETWEEN 0 AND 300 THEN note_turnaround_minutes END
        AS note_turnaround_minutes)
FROM {kept_encounters}
