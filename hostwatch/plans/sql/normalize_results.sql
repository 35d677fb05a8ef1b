-- Scored rows under the report's column names.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp")
  FROM anomaly_results),
rn AS (
  SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_delta_mb,
         net_recv_delta_mb, uptime_seconds, anomaly_score, is_anomaly AS anomaly_flag, cpu_zscore,
         memory_zscore, disk_zscore, net_sent_zscore, net_recv_zscore, uptime_zscore,
         top_driver AS dominant_driver, driver_count, explanation, anomaly_strength AS severity
  FROM r)
SELECT * FROM rn
