-- The encounters with their day and month, and with quality and turnaround as decimals.
SELECT encounter_id, patient_id, provider_id, encounter_date, encounter_type, notes_status,
    encounter_date::DATE AS day, strftime(encounter_date, '%Y-%m') AS month,
    note_quality_score::DECIMAL(30, 4) AS q, note_turnaround_minutes::DECIMAL(30, 4) AS tat
FROM encounters
