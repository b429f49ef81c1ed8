-- Activity rows with date key and duration.
SELECT activity_id, encounter_id, scribe_id, strftime(start_time, '%Y%m%d')::INT AS date_key,
    round((epoch_us(end_time) - epoch_us(start_time)) / 6000000) / 10 AS duration_minutes,
    edits_count, quality_score
FROM scribe_activity
