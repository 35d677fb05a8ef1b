-- Reset-safe deltas recomputed from stored totals per host in id order.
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
cd AS (SELECT id, host, net_sent_delta_mb AS stored_sent, net_recv_delta_mb AS stored_recv,
  CASE WHEN net_sent_total_mb IS NULL THEN NULL
       WHEN lag(net_sent_total_mb) OVER w IS NULL THEN 0.0
       ELSE greatest(net_sent_total_mb - lag(net_sent_total_mb) OVER w, 0.0) END AS recomputed_sent,
  CASE WHEN net_recv_total_mb IS NULL THEN NULL
       WHEN lag(net_recv_total_mb) OVER w IS NULL THEN 0.0
       ELSE greatest(net_recv_total_mb - lag(net_recv_total_mb) OVER w, 0.0) END AS recomputed_recv
  FROM m WINDOW w AS (PARTITION BY host ORDER BY id))
SELECT id, host, recomputed_sent AS net_sent_delta_mb, recomputed_recv AS net_recv_delta_mb FROM cd
