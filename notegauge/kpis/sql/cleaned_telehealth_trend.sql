-- The telehealth trend of the named specialties on tidy visits.
WITH tidied AS {tidy_encounters}
FROM (WITH encounters AS (FROM tidied) FROM {telehealth_adoption_trend})
WHERE specialty IS NOT NULL
