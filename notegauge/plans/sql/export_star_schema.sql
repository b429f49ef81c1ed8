-- The encounter fact.
SELECT encounter_id, strftime(encounter_date, '%Y%m%d')::INT AS date_key, patient_id, provider_id,
    diagnosis_code, encounter_type, notes_status, note_turnaround_minutes, note_quality_score,
    coalesce(note_turnaround_minutes <= coalesce(target_tat, 45), false) AS sla_met
FROM {clean_encounters} LEFT JOIN {provider_targets} USING (provider_id)
