-- Per-feature means overall, for normal and for flagged rows.
WITH a AS (
  SELECT 0 AS pos, 'cpu_percent' AS feature, avg(cpu_percent) AS o, avg(cpu_percent) FILTER (WHERE is_anomaly = 0) AS n, avg(cpu_percent) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results UNION ALL SELECT 1 AS pos, 'memory_percent' AS feature, avg(memory_percent) AS o, avg(memory_percent) FILTER (WHERE is_anomaly = 0) AS n, avg(memory_percent) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results UNION ALL SELECT 2 AS pos, 'disk_percent' AS feature, avg(disk_percent) AS o, avg(disk_percent) FILTER (WHERE is_anomaly = 0) AS n, avg(disk_percent) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results UNION ALL SELECT 3 AS pos, 'net_sent_delta_mb' AS feature, avg(net_sent_delta_mb) AS o, avg(net_sent_delta_mb) FILTER (WHERE is_anomaly = 0) AS n, avg(net_sent_delta_mb) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results UNION ALL SELECT 4 AS pos, 'net_recv_delta_mb' AS feature, avg(net_recv_delta_mb) AS o, avg(net_recv_delta_mb) FILTER (WHERE is_anomaly = 0) AS n, avg(net_recv_delta_mb) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results UNION ALL SELECT 5 AS pos, 'uptime_seconds' AS feature, avg(uptime_seconds) AS o, avg(uptime_seconds) FILTER (WHERE is_anomaly = 0) AS n, avg(uptime_seconds) FILTER (WHERE is_anomaly = 1) AS a FROM anomaly_results)
SELECT feature, round(o, 3) AS overall_mean, round(n, 3) AS normal_mean, round(a, 3) AS anomaly_mean, round(a - n, 3) AS difference_vs_normal,
  CASE WHEN a - n IS NULL THEN 'Not enough data' WHEN a - n > 0 THEN 'Higher in anomalies' WHEN a - n < 0 THEN 'Lower in anomalies' ELSE 'Similar' END AS pattern
FROM a
