-- Readings fit for modelling.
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
  FROM m),
s4 AS (
  SELECT * FROM mi
  WHERE "timestamp" IS NOT NULL AND second("timestamp") = 0
    AND cpu_percent IS NOT NULL AND memory_percent IS NOT NULL AND disk_percent IS NOT NULL
    AND net_sent_delta_mb IS NOT NULL AND net_recv_delta_mb IS NOT NULL AND uptime_seconds IS NOT NULL
    AND cpu_percent BETWEEN 0 AND 100 AND memory_percent BETWEEN 0 AND 100 AND disk_percent BETWEEN 0 AND 100
    AND net_sent_delta_mb >= 0 AND net_recv_delta_mb >= 0),
cs AS (SELECT quantile_cont(net_sent_delta_mb, 0.995) AS c FROM s4),
s4a AS (SELECT s4.* FROM s4, cs WHERE s4.net_sent_delta_mb <= cs.c),
cr AS (SELECT quantile_cont(net_recv_delta_mb, 0.995) AS c FROM s4a),
cl AS (SELECT s4a.* FROM s4a, cr WHERE s4a.net_recv_delta_mb <= cr.c)
SELECT * FROM cl
