-- The lowest encounter_id of each patient, provider and day, as given, with the group's size.
SELECT *, count(*) OVER visit AS copies
FROM encounters
WINDOW visit AS (PARTITION BY patient_id, provider_id, encounter_date::DATE)
QUALIFY encounter_id = min(encounter_id) OVER visit
