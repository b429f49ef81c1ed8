-- The 1,500 latest visits of the 20 busiest providers.
SELECT encounter_uid, patient_uid, provider_uid, started_at AS encounter_date,
    (provider_id - 100)::INT AS provider_rank,
    (row_number() OVER (ORDER BY started_at DESC, encounter_uid))::INT AS recency_rank
FROM (SELECT DISTINCT * FROM {read_source_encounters})
SEMI JOIN source_patients USING (patient_uid)
JOIN {conform_providers} USING (provider_uid)
WHERE provider_id <= 120 AND started_at IS NOT NULL
QUALIFY recency_rank <= 1500
