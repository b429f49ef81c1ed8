-- Each scribe's pace and quality per specialty.
SELECT scribe_id, specialty, scribes.name, count(*) AS notes,
    count(DISTINCT [start_time::DATE]) AS active_days, notes / active_days AS notes_per_day,
    avg(round(1e4 * quality_score)) / 1e4 AS avg_quality
FROM scribe_activity
JOIN scribes USING (scribe_id)
LEFT JOIN {kept_encounters} USING (encounter_id)
LEFT JOIN providers USING (provider_id)
GROUP BY scribe_id, specialty, scribes.name
