-- The tidy encounters with gaps filled by group medians, then by the filled column's median.
WITH exact AS (
    SELECT e.*, specialty,
        note_quality_score::DECIMAL(18, 4) AS q, note_turnaround_minutes::DECIMAL(18, 4) AS tat
    FROM {tidy_encounters} e LEFT JOIN providers USING (provider_id)
), by_group AS (
    SELECT * REPLACE (
        coalesce(q, CASE WHEN provider_id IS NOT NULL
            THEN median(q) OVER (PARTITION BY provider_id) END) AS q,
        coalesce(tat, CASE WHEN specialty IS NOT NULL
            THEN median(tat) OVER (PARTITION BY specialty) END) AS tat)
    FROM exact
)
SELECT encounter_id, patient_id, provider_id, encounter_date, encounter_type, diagnosis_code,
    procedure_code, notes_status,
    coalesce(tat, median(tat) OVER ())::DOUBLE AS note_turnaround_minutes,
    coalesce(q, median(q) OVER ())::DOUBLE AS note_quality_score,
    by_group.note_quality_score IS NULL AS quality_filled,
    by_group.note_turnaround_minutes IS NULL AS tat_filled
FROM by_group
