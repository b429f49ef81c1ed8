-- Rows that each cleaning step changes or removes.
WITH given AS (
    SELECT count(*) AS n,
        count(*) FILTER (encounter_type IS NULL OR regexp_matches(encounter_type,
            '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$|(^|\PL)[\p{Ll}]|\pL[\p{Lu}]')) AS respelt
    FROM encounters
), kept AS (
    SELECT count(*) AS n, count(note_quality_score) AS scored,
        count(*) FILTER (note_turnaround_minutes BETWEEN 0 AND 300) AS good,
        count(*) FILTER (note_turnaround_minutes NOT BETWEEN 0 AND 300) AS bad
    FROM {kept_encounters}
)
SELECT * FROM (VALUES
    (1, 'Fix casing', 'Visit types that were null or had to be respelt',
        (SELECT respelt FROM given)),
    (2, 'Remove duplicates', 'Repeats of a patient, provider and day',
        (SELECT n FROM given) - (SELECT n FROM kept)),
    (3, 'Remove bad TAT', 'Impossible turnarounds set to null', (SELECT bad FROM kept)),
    (4, 'Fill quality nulls', 'Scores filled with a median',
        (SELECT if(scored > 0, n - scored, 0) FROM kept)),
    (5, 'Fill TAT nulls', 'Turnarounds filled with a median',
        (SELECT if(good > 0, n - good, 0) FROM kept)),
    (6, 'Final', 'Rows read minus rows kept', (SELECT n FROM given) - (SELECT n FROM kept))
) steps(step_no, step, detail, rows_affected)
