-- All providers in a dense rank by mean quality.
SELECT provider_id, name, specialty, avg(round(1e4 * note_quality_score)) / 1e4 AS avg_quality,
    (dense_rank() OVER (ORDER BY round(coalesce(avg_quality, 0), 9) DESC))::INT AS quality_rank,
    (quality_rank <= 5)::INT AS is_top_5
FROM providers LEFT JOIN {clean_encounters} USING (provider_id)
GROUP BY provider_id, name, specialty
