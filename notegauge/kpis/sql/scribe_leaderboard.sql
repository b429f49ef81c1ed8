-- All scribes in productivity fifths and quality tiers.
WITH board AS (
    SELECT scribe_id, name AS scribe_name, experience_months, shift,
        coalesce(notes, 0) AS notes_completed, coalesce(days, 0) AS active_days,
        round(10 * notes_completed / greatest(1, active_days)) / 10 AS notes_per_day,
        avg_quality, avg_edits, avg_duration_min
    FROM scribes LEFT JOIN {scribe_workloads} USING (scribe_id)
)
SELECT *, (ntile(5) OVER fastest)::INT AS productivity_quintile,
    if(ntile(5) OVER weakest = 1, 'Needs Training',
        if(ntile(5) OVER strongest = 1, 'Top Performer', 'On Track')) AS performance_tier
FROM board
WINDOW fastest AS (ORDER BY notes_per_day DESC, scribe_id),
    weakest AS (ORDER BY avg_quality NULLS FIRST, scribe_id),
    strongest AS (ORDER BY avg_quality DESC NULLS LAST, scribe_id)
