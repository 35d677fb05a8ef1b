-- Health of the latest reading.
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
l AS (SELECT * FROM m ORDER BY "timestamp" DESC NULLS LAST, id DESC LIMIT 1),
n AS (SELECT count(*) AS c FROM m)
SELECT CASE WHEN n.c = 0 THEN 'No data'
            WHEN coalesce(l.cpu_percent >= 80, FALSE) OR coalesce(l.memory_percent >= 80, FALSE) OR coalesce(l.disk_percent >= 85, FALSE) THEN 'Warning'
            ELSE 'Healthy' END AS status, l.cpu_percent, l.memory_percent, l.disk_percent
FROM n LEFT JOIN l ON TRUE
