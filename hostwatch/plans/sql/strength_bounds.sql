-- Highest score per case-insensitive strength label.
SELECT lower(anomaly_strength) AS label, max(anomaly_score) AS max_score FROM anomaly_results WHERE lower(anomaly_strength) IN ('weak', 'moderate', 'strong') GROUP BY 1 ORDER BY 1
