-- Daily means beside their means over seven recorded days, and the two anomaly tests.
WITH days AS (
    SELECT day, count(*) AS encounter_count,
        round(1000 * sum(q) / count(q)) AS thousandths, round(10 * sum(tat) / count(tat)) AS tenths
    FROM {exact_encounters}
    WHERE day IS NOT NULL
    GROUP BY day
), rolled AS (
    SELECT *, count(*) OVER week = 7 AS full_week,
        round(sum(thousandths) OVER week / count(thousandths) OVER week) AS week_thousandths,
        round(sum(tenths) OVER week / count(tenths) OVER week) AS week_tenths
    FROM days
    WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)
)
SELECT day, encounter_count, thousandths / 1000 AS avg_quality, tenths / 10 AS avg_tat,
    week_thousandths / 1000 AS rolling_7d_quality, week_tenths / 10 AS rolling_7d_tat,
    full_week AND 100 * thousandths < 85 * week_thousandths AS quality_dropped,
    full_week AND 100 * tenths > 120 * week_tenths AS turnaround_spiked
FROM rolled
