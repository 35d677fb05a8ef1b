-- Metrics rows derived from raw samples: MiB counters, uptime and reset-safe deltas per host in id order.
WITH d AS (
  SELECT DISTINCT id, host, "timestamp",
         CASE WHEN isnan(cpu_percent) THEN NULL ELSE cpu_percent END AS cpu_percent,
         CASE WHEN isnan(memory_percent) THEN NULL ELSE memory_percent END AS memory_percent,
         CASE WHEN isnan(disk_percent) THEN NULL ELSE disk_percent END AS disk_percent,
         bytes_sent, bytes_recv, boot_time
  FROM raw_readings),
n AS (
  SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent,
         bytes_sent / 1048576.0 AS net_sent_total_mb, bytes_recv / 1048576.0 AS net_recv_total_mb,
         date_diff('microsecond', boot_time, "timestamp") / 1000000.0 AS uptime_seconds
  FROM d)
SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_total_mb, net_recv_total_mb,
  CASE WHEN net_sent_total_mb IS NULL THEN NULL WHEN lag(net_sent_total_mb) OVER w IS NULL THEN 0.0
       ELSE greatest(net_sent_total_mb - lag(net_sent_total_mb) OVER w, 0.0) END AS net_sent_delta_mb,
  CASE WHEN net_recv_total_mb IS NULL THEN NULL WHEN lag(net_recv_total_mb) OVER w IS NULL THEN 0.0
       ELSE greatest(net_recv_total_mb - lag(net_recv_total_mb) OVER w, 0.0) END AS net_recv_delta_mb,
  uptime_seconds, CAST("timestamp" AS DATE) AS day
FROM n WINDOW w AS (PARTITION BY host ORDER BY id)
