-- Each reading's feature farthest from the table mean in sample deviations.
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
st AS (SELECT avg(cpu_percent) AS m0, stddev_samp(cpu_percent) AS s0, min(cpu_percent) AS lo0, max(cpu_percent) AS hi0, avg(memory_percent) AS m1, stddev_samp(memory_percent) AS s1, min(memory_percent) AS lo1, max(memory_percent) AS hi1, avg(disk_percent) AS m2, stddev_samp(disk_percent) AS s2, min(disk_percent) AS lo2, max(disk_percent) AS hi2, avg(net_sent_delta_mb) AS m3, stddev_samp(net_sent_delta_mb) AS s3, min(net_sent_delta_mb) AS lo3, max(net_sent_delta_mb) AS hi3, avg(net_recv_delta_mb) AS m4, stddev_samp(net_recv_delta_mb) AS s4, min(net_recv_delta_mb) AS lo4, max(net_recv_delta_mb) AS hi4, avg(uptime_seconds) AS m5, stddev_samp(uptime_seconds) AS s5, min(uptime_seconds) AS lo5, max(uptime_seconds) AS hi5 FROM m),
zl AS (
  SELECT id, 0 AS pos, 'cpu_percent' AS feature, CASE WHEN s0 IS NOT NULL AND s0 <> 0 AND lo0 <> hi0 THEN abs((cpu_percent - m0) / s0) END AS az FROM m, st UNION ALL SELECT id, 1 AS pos, 'memory_percent' AS feature, CASE WHEN s1 IS NOT NULL AND s1 <> 0 AND lo1 <> hi1 THEN abs((memory_percent - m1) / s1) END AS az FROM m, st UNION ALL SELECT id, 2 AS pos, 'disk_percent' AS feature, CASE WHEN s2 IS NOT NULL AND s2 <> 0 AND lo2 <> hi2 THEN abs((disk_percent - m2) / s2) END AS az FROM m, st UNION ALL SELECT id, 3 AS pos, 'net_sent_delta_mb' AS feature, CASE WHEN s3 IS NOT NULL AND s3 <> 0 AND lo3 <> hi3 THEN abs((net_sent_delta_mb - m3) / s3) END AS az FROM m, st UNION ALL SELECT id, 4 AS pos, 'net_recv_delta_mb' AS feature, CASE WHEN s4 IS NOT NULL AND s4 <> 0 AND lo4 <> hi4 THEN abs((net_recv_delta_mb - m4) / s4) END AS az FROM m, st UNION ALL SELECT id, 5 AS pos, 'uptime_seconds' AS feature, CASE WHEN s5 IS NOT NULL AND s5 <> 0 AND lo5 <> hi5 THEN abs((uptime_seconds - m5) / s5) END AS az FROM m, st),
rk AS (SELECT id, feature, row_number() OVER (PARTITION BY id ORDER BY az DESC, pos) AS k FROM zl WHERE az IS NOT NULL)
SELECT m.id, rk.feature AS dominant_driver FROM m LEFT JOIN rk ON rk.id = m.id AND rk.k = 1
