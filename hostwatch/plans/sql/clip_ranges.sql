-- Percentages clamped to [0, 100] and deltas to >= 0.
WITH m AS (
  SELECT id, host,
         CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp",
         CASE WHEN isnan(cpu_percent) THEN NULL ELSE cpu_percent END AS cpu_percent,
         CASE WHEN isnan(memory_percent) THEN NULL ELSE memory_percent END AS memory_percent,
         CASE WHEN isnan(disk_percent) THEN NULL ELSE disk_percent END AS disk_percent,
         CASE WHEN isnan(net_sent_total_mb) THEN NULL ELSE net_sent_total_mb END AS net_sent_total_mb,
         CASE WHEN isnan(net_recv_total_mb) THEN NULL ELSE net_recv_total_mb END AS net_recv_total_mb,
         CASE WHEN isnan(net_sent_delta_mb) THEN NULL ELSE net_sent_delta_mb END AS net_sent_delta_mb,
         CASE WHEN isnan(net_recv_delta_mb) THEN NULL ELSE net_recv_delta_mb END AS net_recv_delta_mb,
         CASE WHEN isnan(uptime_seconds) THEN NULL ELSE uptime_seconds END AS uptime_seconds
  FROM metrics),
mi AS (
  SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent,
         net_sent_delta_mb, net_recv_delta_mb, uptime_seconds
  FROM m)
SELECT id, host, "timestamp",
  CASE WHEN cpu_percent < 0 THEN 0.0 WHEN cpu_percent > 100 THEN 100.0 ELSE cpu_percent END AS cpu_percent,
  CASE WHEN memory_percent < 0 THEN 0.0 WHEN memory_percent > 100 THEN 100.0 ELSE memory_percent END AS memory_percent,
  CASE WHEN disk_percent < 0 THEN 0.0 WHEN disk_percent > 100 THEN 100.0 ELSE disk_percent END AS disk_percent,
  CASE WHEN net_sent_delta_mb < 0 THEN 0.0 ELSE net_sent_delta_mb END AS net_sent_delta_mb,
  CASE WHEN net_recv_delta_mb < 0 THEN 0.0 ELSE net_recv_delta_mb END AS net_recv_delta_mb,
  uptime_seconds
FROM mi
