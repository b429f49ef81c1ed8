-- The provider months that raise an alert.
WITH months AS (
    SELECT provider_id, month, count(*) AS n,
        round(1000 * sum(q) / count(*)) AS thousandths, round(10 * sum(tat) / count(*)) AS tenths
    FROM {measured_encounters} SEMI JOIN providers USING (provider_id)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT m.provider_id, m.month, m.n AS encounters,
    m.thousandths / 1000 AS avg_quality, m.tenths / 10 AS avg_tat,
    p.month AS prev_month, p.thousandths / 1000 AS prev_quality, p.tenths / 10 AS prev_tat,
    CASE WHEN 100 * m.thousandths < 95 * p.thousandths THEN 'ALERT: Quality dropped >5%'
        WHEN 100 * m.tenths > 110 * p.tenths THEN 'ALERT: TAT increased >10%' END AS status_flag
FROM months m ASOF JOIN months p ON m.provider_id = p.provider_id AND m.month > p.month
WHERE least(m.n, p.n) >= 5 AND status_flag IS NOT NULL
