-- Daily quality and its mean over seven calendar days.
SELECT full_date, avg(round(1e4 * note_quality_score)) / 1e4 AS avg_quality,
    avg(avg(round(1e4 * note_quality_score)) / 1e4)
        OVER (ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING) AS rolling_7d_quality
FROM {dim_dates} LEFT JOIN {clean_encounters} ON encounter_date::DATE = full_date
GROUP BY full_date
