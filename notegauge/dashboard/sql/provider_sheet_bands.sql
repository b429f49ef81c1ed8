-- The cleaned scorecard with its bands.
SELECT * EXCLUDE (unique_patients),
    CASE WHEN avg_quality >= 0.9 THEN 'good' WHEN avg_quality < 0.85 THEN 'bad' END AS quality_band,
    CASE WHEN avg_tat > 50 THEN 'bad' END AS tat_band,
    CASE WHEN rank_in_specialty = 1 THEN 'good' END AS rank_band
FROM {cleaned_scorecard}
