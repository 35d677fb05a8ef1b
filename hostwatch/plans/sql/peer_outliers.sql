-- Hours in which a host's use lay more than 20 points from the mean of at least three other hosts of its role.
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
v AS (
  SELECT host, "timestamp" AS ts, 'cpu_percent' AS metric, cpu_percent AS x FROM m
  UNION ALL SELECT host, "timestamp", 'memory_percent', memory_percent FROM m
  UNION ALL SELECT host, "timestamp", 'disk_percent', disk_percent FROM m),
h AS (SELECT host, split_part(host, '-', 1) AS role, date_trunc('hour', ts) AS hour_start, metric, avg(x) AS host_mean
      FROM v WHERE ts IS NOT NULL AND x IS NOT NULL GROUP BY ALL)
SELECT a.host, a.hour_start, a.metric, any_value(a.host_mean) AS host_mean, count(*) AS peers, avg(b.host_mean) AS peer_mean,
       any_value(a.host_mean) - avg(b.host_mean) AS difference
FROM h a JOIN h b ON a.role = b.role AND a.hour_start = b.hour_start AND a.metric = b.metric AND a.host <> b.host
GROUP BY a.host, a.hour_start, a.metric HAVING count(*) >= 3 AND abs(difference) > 20 + 1e-9
