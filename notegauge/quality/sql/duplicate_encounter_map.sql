-- Each dropped encounter with its survivor and the log entries that point to it.
SELECT e.encounter_id, k.encounter_id AS kept_encounter_id, k.copies AS group_size,
    e.note_quality_score IS DISTINCT FROM k.note_quality_score
        OR e.note_turnaround_minutes IS DISTINCT FROM k.note_turnaround_minutes AS scores_differ,
    (SELECT count(DISTINCT activity_id) FROM scribe_activity a
        WHERE a.encounter_id = e.encounter_id) AS activities,
    (SELECT count(DISTINCT audit_id) FROM quality_audit_log a
        WHERE a.encounter_id = e.encounter_id) AS audits
FROM encounters e JOIN {kept_encounters} k
    ON e.patient_id IS NOT DISTINCT FROM k.patient_id
    AND e.provider_id IS NOT DISTINCT FROM k.provider_id
    AND e.encounter_date::DATE IS NOT DISTINCT FROM k.encounter_date::DATE
WHERE e.encounter_id <> k.encounter_id
