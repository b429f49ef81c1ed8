-- The anomalous ones among the last 90 recorded days.
SELECT day, avg_quality, rolling_7d_quality, avg_tat, rolling_7d_tat, anomaly_flag,
    count(*) OVER () AS anomaly_count
FROM (FROM {daily_trends} ORDER BY day DESC LIMIT 90)
WHERE anomaly_flag <> 'Normal'
