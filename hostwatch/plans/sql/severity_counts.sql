-- Rows per exact severity text, null included.
SELECT anomaly_strength AS severity, count(*) AS count FROM anomaly_results GROUP BY anomaly_strength ORDER BY count DESC, severity NULLS LAST
