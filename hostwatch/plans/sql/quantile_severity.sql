-- Severity by the exact 90th and 70th score percentiles.
WITH q AS (SELECT quantile_cont(anomaly_score, 0.9) AS p90, quantile_cont(anomaly_score, 0.7) AS p70 FROM anomaly_results)
SELECT id, anomaly_score, CASE WHEN anomaly_score IS NULL THEN 'Unknown' WHEN anomaly_score >= p90 THEN 'Severe'
  WHEN anomaly_score >= p70 THEN 'Moderate' ELSE 'Mild' END AS severity FROM anomaly_results, q
