-- Flagged share per host.
SELECT host, count(*) AS row_count, count(*) FILTER (WHERE is_anomaly = 1) AS anomalies,
  100.0 * count(*) FILTER (WHERE is_anomaly = 1) / count(*) AS anomaly_rate, max(anomaly_score) AS max_score
FROM anomaly_results GROUP BY host ORDER BY anomaly_rate DESC, host
