-- Features ranked by flagged rows' mean |z| against the table's sample statistics.
WITH st AS (SELECT avg(cpu_percent) AS m0, stddev_samp(cpu_percent) AS s0, min(cpu_percent) AS lo0, max(cpu_percent) AS hi0, avg(memory_percent) AS m1, stddev_samp(memory_percent) AS s1, min(memory_percent) AS lo1, max(memory_percent) AS hi1, avg(disk_percent) AS m2, stddev_samp(disk_percent) AS s2, min(disk_percent) AS lo2, max(disk_percent) AS hi2, avg(net_sent_delta_mb) AS m3, stddev_samp(net_sent_delta_mb) AS s3, min(net_sent_delta_mb) AS lo3, max(net_sent_delta_mb) AS hi3, avg(net_recv_delta_mb) AS m4, stddev_samp(net_recv_delta_mb) AS s4, min(net_recv_delta_mb) AS lo4, max(net_recv_delta_mb) AS hi4, avg(uptime_seconds) AS m5, stddev_samp(uptime_seconds) AS s5, min(uptime_seconds) AS lo5, max(uptime_seconds) AS hi5 FROM anomaly_results),
a AS (
  SELECT 0 AS pos, 'cpu_percent' AS feature, avg(CASE WHEN is_anomaly = 1 AND s0 IS NOT NULL AND s0 <> 0 AND lo0 <> hi0 THEN abs(cpu_percent - m0) / s0 END) AS avg_abs_zscore FROM anomaly_results, st UNION ALL SELECT 1 AS pos, 'memory_percent' AS feature, avg(CASE WHEN is_anomaly = 1 AND s1 IS NOT NULL AND s1 <> 0 AND lo1 <> hi1 THEN abs(memory_percent - m1) / s1 END) AS avg_abs_zscore FROM anomaly_results, st UNION ALL SELECT 2 AS pos, 'disk_percent' AS feature, avg(CASE WHEN is_anomaly = 1 AND s2 IS NOT NULL AND s2 <> 0 AND lo2 <> hi2 THEN abs(disk_percent - m2) / s2 END) AS avg_abs_zscore FROM anomaly_results, st UNION ALL SELECT 3 AS pos, 'net_sent_delta_mb' AS feature, avg(CASE WHEN is_anomaly = 1 AND s3 IS NOT NULL AND s3 <> 0 AND lo3 <> hi3 THEN abs(net_sent_delta_mb - m3) / s3 END) AS avg_abs_zscore FROM anomaly_results, st UNION ALL SELECT 4 AS pos, 'net_recv_delta_mb' AS feature, avg(CASE WHEN is_anomaly = 1 AND s4 IS NOT NULL AND s4 <> 0 AND lo4 <> hi4 THEN abs(net_recv_delta_mb - m4) / s4 END) AS avg_abs_zscore FROM anomaly_results, st UNION ALL SELECT 5 AS pos, 'uptime_seconds' AS feature, avg(CASE WHEN is_anomaly = 1 AND s5 IS NOT NULL AND s5 <> 0 AND lo5 <> hi5 THEN abs(uptime_seconds - m5) / s5 END) AS avg_abs_zscore FROM anomaly_results, st)
SELECT feature, avg_abs_zscore FROM a WHERE avg_abs_zscore IS NOT NULL ORDER BY avg_abs_zscore DESC, pos
