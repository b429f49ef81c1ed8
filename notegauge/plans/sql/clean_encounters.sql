-- The cleaned encounters.
SELECT * EXCLUDE (quality_filled, tat_filled),
    strftime(encounter_date, '%Y-%m') AS month,
    dayname(encounter_date) AS day_of_week,
    isodow(encounter_date) >= 6 AS is_weekend,
    hour(encounter_date)::INT AS hour
FROM {filled_encounters}
