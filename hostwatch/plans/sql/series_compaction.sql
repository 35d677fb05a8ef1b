-- One summary per host and clock hour before the last seven days.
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
c AS (SELECT date_trunc('hour', max("timestamp") - INTERVAL 7 DAYS) AS cutoff FROM m)
SELECT host, date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings, avg(cpu_percent) AS cpu_mean, max(cpu_percent) AS cpu_max,
       avg(memory_percent) AS memory_mean, max(memory_percent) AS memory_max, avg(disk_percent) AS disk_mean, max(disk_percent) AS disk_max,
       sum(net_sent_delta_mb) AS sent_mb, sum(net_recv_delta_mb) AS recv_mb
FROM m, c WHERE "timestamp" < cutoff GROUP BY ALL
