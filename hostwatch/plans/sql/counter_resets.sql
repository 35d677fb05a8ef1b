-- Counter falls per host.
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
s AS (SELECT host, net_sent_total_mb < lag(net_sent_total_mb) OVER (PARTITION BY host ORDER BY id) AS r FROM m WHERE net_sent_total_mb IS NOT NULL),
v AS (SELECT host, net_recv_total_mb < lag(net_recv_total_mb) OVER (PARTITION BY host ORDER BY id) AS r FROM m WHERE net_recv_total_mb IS NOT NULL),
h AS (SELECT DISTINCT host FROM m)
SELECT h.host, coalesce((SELECT count(*) FROM s WHERE s.host = h.host AND s.r), 0) AS sent_resets,
       coalesce((SELECT count(*) FROM v WHERE v.host = h.host AND v.r), 0) AS recv_resets FROM h
