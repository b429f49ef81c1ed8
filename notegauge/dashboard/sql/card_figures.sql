-- The six cards per card_key of the enclosing statement's "chosen" visits.
SELECT card_key, count(encounter_id) AS total_encounters,
    round(1000 * sum(note_quality_score::DECIMAL(30, 4)) / count(note_quality_score)) / 1000
        AS avg_quality,
    round(10 * sum(note_turnaround_minutes::DECIMAL(30, 4)) / count(note_turnaround_minutes)) / 10
        AS avg_tat,
    round(1000 * count(*) FILTER (notes_status = 'Completed') / count(*)) / 10 AS completion_rate,
    round(1000 * count(*) FILTER (encounter_type = 'Telehealth') / count(*)) / 10 AS telehealth_pct,
    count(DISTINCT patient_id) AS unique_patients
FROM chosen
GROUP BY card_key
