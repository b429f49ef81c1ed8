-- Counts and rounded means per scribe_id.
SELECT scribe_id, count(*) AS notes, count(DISTINCT start_time::DATE) AS days,
    round(1000 * sum(quality_score::DECIMAL(30, 4)) / count(quality_score)) / 1000 AS avg_quality,
    round(10 * sum(edits_count) / count(edits_count)) / 10 AS avg_edits,
    round(sum(epoch_us(end_time) - epoch_us(start_time))
        / (6000000 * count(end_time - start_time))) / 10 AS avg_duration_min
FROM scribe_activity
WHERE scribe_id IS NOT NULL
GROUP BY scribe_id
