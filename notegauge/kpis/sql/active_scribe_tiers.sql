-- Working scribes in equal-frequency bins and percentile tiers.
WITH board AS (
    SELECT scribe_id, name, experience_months, shift, notes AS notes_completed, days AS active_days,
        round(10 * notes / nullif(days, 0)) / 10 AS notes_per_day,
        avg_quality, avg_edits, avg_duration_min
    FROM {scribe_workloads} LEFT JOIN scribes USING (scribe_id)
)
SELECT *,
    CASE WHEN notes_per_day IS NOT NULL THEN greatest(1, ceil(
        5 * (row_number() OVER (ORDER BY notes_per_day NULLS LAST, scribe_id) - 1)
        / nullif(count(notes_per_day) OVER () - 1, 0)))::INT END AS productivity_quintile,
    CASE WHEN avg_quality > quantile_cont(avg_quality, 0.8) OVER () - 1e-9 THEN 'Top Performer'
        WHEN avg_quality < quantile_cont(avg_quality, 0.2) OVER () + 1e-9 THEN 'Needs Training'
        ELSE 'On Track' END AS performance_tier
FROM board
