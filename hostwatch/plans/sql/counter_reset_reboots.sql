-- Per host in id order: sent-counter falls with and without an uptime fall, and uptime falls.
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
  FROM metrics), p AS (
  SELECT host, net_sent_total_mb < lag(net_sent_total_mb) OVER w AS reset, uptime_seconds < lag(uptime_seconds) OVER w AS reboot
  FROM m WINDOW w AS (PARTITION BY host ORDER BY id))
SELECT host, count(*) FILTER (WHERE coalesce(reset, FALSE) AND coalesce(reboot, FALSE)) AS resets_with_reboot,
       count(*) FILTER (WHERE coalesce(reset, FALSE) AND NOT coalesce(reboot, FALSE)) AS resets_without_reboot,
       count(*) FILTER (WHERE coalesce(reboot, FALSE)) AS reboots
FROM p GROUP BY host ORDER BY host
