-- Per host and week (Monday start): readings, mean CPU, memory and disk, and change from the previous week with readings.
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
  FROM metrics), wk AS (
  SELECT host, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, count(*) AS readings,
         avg(cpu_percent) AS avg_cpu, avg(memory_percent) AS avg_memory, avg(disk_percent) AS avg_disk
  FROM m WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT host, week_start, readings, avg_cpu, avg_memory, avg_disk,
       avg_cpu - lag(avg_cpu) OVER w AS cpu_change, avg_memory - lag(avg_memory) OVER w AS memory_change,
       avg_disk - lag(avg_disk) OVER w AS disk_change
FROM wk WINDOW w AS (PARTITION BY host ORDER BY week_start)
