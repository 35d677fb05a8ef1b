-- Each reading against its own host's last day, and network traffic per minute.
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
gaps AS (SELECT *, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY host ORDER BY id))) / 60000000.0 AS gap FROM m),
d AS (
  SELECT *, avg(cpu_percent) OVER w AS cpu_mean, avg(memory_percent) OVER w AS memory_mean, avg(disk_percent) OVER w AS disk_mean
  FROM gaps WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY host ORDER BY "timestamp" RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT id, host, "timestamp", CASE WHEN gap > 0 THEN gap END AS minutes,
       CASE WHEN gap > 0 THEN net_sent_delta_mb / gap END AS sent_per_minute, CASE WHEN gap > 0 THEN net_recv_delta_mb / gap END AS recv_per_minute,
       CASE WHEN abs(cpu_percent - cpu_mean) <= 1e-9 THEN 0 ELSE cpu_percent - cpu_mean END AS cpu_change,
       CASE WHEN abs(memory_percent - memory_mean) <= 1e-9 THEN 0 ELSE memory_percent - memory_mean END AS memory_change,
       CASE WHEN abs(disk_percent - disk_mean) <= 1e-9 THEN 0 ELSE disk_percent - disk_mean END AS disk_change
FROM d
