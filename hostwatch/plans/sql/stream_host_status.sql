-- Each host's latest raw reading and its health.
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
  FROM d),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY "timestamp" DESC, id DESC) AS k FROM d) WHERE k = 1)
SELECT host, id, "timestamp",
  CASE WHEN coalesce(cpu_percent >= 80, FALSE) OR coalesce(memory_percent >= 80, FALSE) OR coalesce(disk_percent >= 85, FALSE)
       THEN 'Warning' ELSE 'Healthy' END AS status,
  cpu_percent, memory_percent, disk_percent
FROM l
