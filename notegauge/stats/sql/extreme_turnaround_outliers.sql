-- The twenty notes furthest from their provider's mean.
SELECT encounter_id, name, specialty, note_turnaround_minutes, z_score
FROM {assessed_turnarounds}
WHERE is_zscore_anomaly
ORDER BY round(abs(z_score), 9) DESC, encounter_id
LIMIT 20
