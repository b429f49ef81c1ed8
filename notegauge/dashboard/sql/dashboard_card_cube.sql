-- The cards of every choice of specialty, visit type and month.
WITH chosen AS (
    SELECT visits.*, [s, t, m] AS card_key
    FROM (FROM {clean_encounters} LEFT JOIN providers USING (provider_id)) visits,
        unnest(list_distinct([specialty, 'All'])) specialties(s),
        unnest(list_distinct([encounter_type, 'All'])) types(t),
        unnest(list_distinct([month, 'All'])) months(m)
)
SELECT card_key[1] AS specialty, card_key[2] AS encounter_type, card_key[3] AS month,
    * EXCLUDE (card_key)
FROM {card_figures}
