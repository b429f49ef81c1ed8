-- The cards of the four default slices.
WITH members AS (
    SELECT *, unnest([
        1,
        if(specialty = 'Cardiology' AND encounter_type = 'Telehealth'
            AND month LIKE '2024-%', 2, 0),
        if(specialty = 'General Practice', 3, 0),
        if(encounter_type = 'In-Person' AND month = '2022-11', 4, 0)]) AS card_key
    FROM {clean_encounters} LEFT JOIN providers USING (provider_id)
), chosen AS (
    FROM range(1, 5) slices(card_key) LEFT JOIN members USING (card_key)
)
SELECT card_key::INT AS slice_no, * EXCLUDE (card_key) FROM {card_figures}
