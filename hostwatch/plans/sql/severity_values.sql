-- Distinct non-null severity texts.
SELECT DISTINCT anomaly_strength AS severity FROM anomaly_results WHERE anomaly_strength IS NOT NULL ORDER BY severity
