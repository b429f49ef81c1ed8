-- Anomaly counts overall and per affected specialty.
SELECT if(grouping(specialty) = 1, 'overall', 'specialty') AS scope, specialty,
    count(*) AS total_analyzed, count(*) FILTER (is_zscore_anomaly) AS zscore_anomalies,
    count(*) FILTER (is_iqr_anomaly) AS iqr_anomalies,
    round(1000 * zscore_anomalies / nullif(total_analyzed, 0)) / 10 AS anomaly_rate_pct
FROM {assessed_turnarounds}
GROUP BY ROLLUP (specialty)
HAVING scope = 'overall' OR (specialty IS NOT NULL AND zscore_anomalies > 0)
