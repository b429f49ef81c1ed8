-- The dashboard's days, over all cleaned visits.
WITH cleaned AS {clean_encounters}
SELECT * EXCLUDE (quality_dropped, turnaround_spiked),
    if(turnaround_spiked, 'TAT Anomaly', if(quality_dropped, 'Quality Anomaly', 'Normal'))
        AS anomaly_flag
FROM (WITH encounters AS (FROM cleaned) FROM {rolling_days})
