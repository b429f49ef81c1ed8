-- The quality monitor's days, over notes with both scores.
WITH measured AS (
    FROM encounters WHERE note_quality_score IS NOT NULL AND note_turnaround_minutes > 0
)
SELECT day, encounter_count, avg_quality, rolling_7d_quality, avg_tat, rolling_7d_tat,
    if(quality_dropped, 'ANOMALY: Quality 15%+ below rolling avg',
        if(turnaround_spiked, 'ANOMALY: TAT 20%+ above rolling avg', 'Normal')) AS anomaly_flag
FROM (WITH encounters AS (FROM measured) FROM {rolling_days})
