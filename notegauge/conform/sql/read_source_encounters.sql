-- The exported visits with their start in UTC.
SELECT encounter_uid, start_text, {utc_start} AS started_at, patient_uid, provider_uid,
    encounter_class, description, reason_description
FROM source_encounters
