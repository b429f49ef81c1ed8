-- Each month against the previous recorded one.
WITH months AS (
    SELECT month, total_encounters AS n, avg_quality::DECIMAL(18, 3) AS q,
        avg_tat::DECIMAL(18, 1) AS tat
    FROM {monthly_executive_kpis}
)
SELECT m.month, m.n AS encounters, m.q::DOUBLE AS avg_quality, m.tat::DOUBLE AS avg_tat,
    p.n AS prev_encounters, p.q::DOUBLE AS prev_quality,
    round(1000 * (m.n - p.n) / p.n) / 10 AS encounter_growth_pct,
    round(10000000 * (m.q - p.q) / nullif(1000 * p.q, 0)) / 100 AS quality_change_pct,
    if(100 * m.q < 95 * p.q, 'ALERT: Quality dropped >5%',
        if(100 * m.tat > 110 * p.tat, 'ALERT: TAT increased >10%', 'OK')) AS status_flag
FROM months m ASOF LEFT JOIN months p ON m.month > p.month
