-- Flagged count and share of all scored rows.
SELECT count(*) FILTER (WHERE is_anomaly = 1) AS anomaly_count, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE is_anomaly = 1) / count(*) END AS anomaly_rate FROM anomaly_results
