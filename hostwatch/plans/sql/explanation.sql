-- Each cleaned row's explanation sentence.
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
cl AS (SELECT s4a.* FROM s4a, cr WHERE s4a.net_recv_delta_mb <= cr.c),
sc AS (
  SELECT avg(cpu_percent) AS m0, CASE WHEN min(cpu_percent) = max(cpu_percent) THEN 1.0 ELSE stddev_pop(cpu_percent) END AS s0,
         avg(memory_percent) AS m1, CASE WHEN min(memory_percent) = max(memory_percent) THEN 1.0 ELSE stddev_pop(memory_percent) END AS s1,
         avg(disk_percent) AS m2, CASE WHEN min(disk_percent) = max(disk_percent) THEN 1.0 ELSE stddev_pop(disk_percent) END AS s2,
         avg(net_sent_delta_mb) AS m3, CASE WHEN min(net_sent_delta_mb) = max(net_sent_delta_mb) THEN 1.0 ELSE stddev_pop(net_sent_delta_mb) END AS s3,
         avg(net_recv_delta_mb) AS m4, CASE WHEN min(net_recv_delta_mb) = max(net_recv_delta_mb) THEN 1.0 ELSE stddev_pop(net_recv_delta_mb) END AS s4,
         avg(uptime_seconds) AS m5, CASE WHEN min(uptime_seconds) = max(uptime_seconds) THEN 1.0 ELSE stddev_pop(uptime_seconds) END AS s5
  FROM cl),
z AS (
  SELECT cl.*, (cpu_percent - m0) / s0 AS cpu_zscore, (memory_percent - m1) / s1 AS memory_zscore,
         (disk_percent - m2) / s2 AS disk_zscore, (net_sent_delta_mb - m3) / s3 AS net_sent_zscore,
         (net_recv_delta_mb - m4) / s4 AS net_recv_zscore, (uptime_seconds - m5) / s5 AS uptime_zscore
  FROM cl, sc),
zsrc AS (SELECT * FROM z),
zl AS (
  SELECT id, pos, label, zv FROM (
    SELECT id, 0 AS pos, 'CPU usage' AS label, cpu_zscore AS zv FROM zsrc UNION ALL
    SELECT id, 1, 'Memory usage', memory_zscore FROM zsrc UNION ALL
    SELECT id, 2, 'Disk usage', disk_zscore FROM zsrc UNION ALL
    SELECT id, 3, 'Network sent', net_sent_zscore FROM zsrc UNION ALL
    SELECT id, 4, 'Network received', net_recv_zscore FROM zsrc UNION ALL
    SELECT id, 5, 'System uptime', uptime_zscore FROM zsrc) WHERE zv IS NOT NULL),
zr AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY abs(zv) DESC, pos) AS rk,
         CASE WHEN zv > 0 THEN 'high' ELSE 'low' END AS dir, abs(zv) >= 2 AS is_driver
  FROM zl),
drv AS (
  SELECT id,
         count(*) FILTER (WHERE is_driver) AS n_drivers,
         max(CASE WHEN rk = 1 THEN label END) AS top_label,
         max(CASE WHEN rk = 1 THEN dir END) AS top_dir
  FROM zr GROUP BY id),
drk AS (
  SELECT id, label, dir, row_number() OVER (PARTITION BY id ORDER BY rk) AS drank
  FROM zr WHERE is_driver),
dtxt AS (
  SELECT id, string_agg(label || ' unusually ' || dir, '; ' ORDER BY drank) AS txt
  FROM drk WHERE drank <= 3 GROUP BY id),
interp AS (
  SELECT drv.id,
         CASE WHEN n_drivers > 0 THEN top_label || ' unusually ' || top_dir
              ELSE top_label || ' slightly unusual (' || top_dir || ')' END AS top_driver,
         CAST(CASE WHEN n_drivers > 0 THEN n_drivers ELSE 1 END AS INTEGER) AS driver_count,
         CASE WHEN n_drivers > 0 THEN dtxt.txt
              ELSE top_label || ' slightly unusual (' || top_dir || ') compared to normal behaviour' END AS explanation
  FROM drv LEFT JOIN dtxt USING (id))
SELECT id, explanation FROM interp
