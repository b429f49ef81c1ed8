-- The notes that either test flags.
SELECT * FROM {assessed_turnarounds} WHERE is_zscore_anomaly OR is_iqr_anomaly
