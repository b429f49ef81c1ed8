-- Finished encounters dealt to the scribes in turn.
SELECT encounter_id, activity_id, scribe_id, encounter_date AS start_time
FROM (
    SELECT *, row_number() OVER (ORDER BY encounter_id) AS activity_id
    FROM encounters
    WHERE notes_status IN ('Completed', 'Reviewed')
) JOIN (SELECT scribe_id, row_number() OVER (ORDER BY scribe_id) - 1 AS seat FROM scribes)
    ON seat = (activity_id - 1) % (SELECT nullif(count(*), 0) FROM scribes)
