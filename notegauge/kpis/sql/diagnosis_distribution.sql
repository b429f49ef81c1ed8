-- Count and share of each diagnosis among the kept visits.
SELECT diagnosis_code, description, category, count(*) AS encounter_count,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS pct,
    (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_count,
    row_number() OVER (ORDER BY count(*) DESC, diagnosis_code) <= 10 AS is_top_10
FROM {kept_encounters} JOIN diagnoses ON diagnosis_code = icd_code
WHERE category IS NOT NULL
GROUP BY diagnosis_code, description, category
