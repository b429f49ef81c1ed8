-- Every timed note of a known provider against that provider's mean and upper fence.
WITH timed AS (
    SELECT encounter_id, provider_id, name, specialty, note_turnaround_minutes AS minutes
    FROM encounters JOIN providers USING (provider_id)
    WHERE note_turnaround_minutes > 0
), norms AS (
    SELECT provider_id, avg(minutes) AS mean,
        if(min(minutes) < max(minutes), stddev_samp(minutes), NULL) AS deviation,
        round(2.5 * quantile_cont(minutes, 0.75) - 1.5 * quantile_cont(minutes, 0.25), 5)
            AS iqr_upper
    FROM timed
    GROUP BY provider_id
)
SELECT encounter_id, provider_id, name, specialty, minutes AS note_turnaround_minutes,
    (minutes - mean) / deviation AS z_score, iqr_upper,
    coalesce(abs(z_score) - 2 > 1e-9, false) AS is_zscore_anomaly,
    minutes - iqr_upper > 1e-9 AS is_iqr_anomaly
FROM timed JOIN norms USING (provider_id)
