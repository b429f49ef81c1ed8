-- The options of the dashboard's filters.
SELECT list_concat(['All'], list_sort(list_distinct(list(specialty)))) AS specialties,
    list_concat(['All'], list_sort(list_distinct(list(encounter_type)))) AS encounter_types,
    min(encounter_date)::DATE AS min_date, max(encounter_date)::DATE AS max_date,
    count(*) AS record_count
FROM {tidy_encounters} LEFT JOIN providers USING (provider_id)
