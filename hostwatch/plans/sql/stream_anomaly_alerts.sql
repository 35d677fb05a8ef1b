-- Every raw reading with a high-risk score by the stored model, explained.
WITH RECURSIVE d AS (
  SELECT DISTINCT id, host, "timestamp",
         CASE WHEN isnan(cpu_percent) THEN NULL ELSE cpu_percent END AS cpu_percent,
         CASE WHEN isnan(memory_percent) THEN NULL ELSE memory_percent END AS memory_percent,
         CASE WHEN isnan(disk_percent) THEN NULL ELSE disk_percent END AS disk_percent,
         bytes_sent, bytes_recv, boot_time
  FROM raw_readings),
n AS (
  SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent,
         bytes_sent / 1048576.0 AS net_sent_total_mb, bytes_recv / 1048576.0 AS net_recv_total_mb,
         date_diff('microsecond', boot_time, "timestamp") / 1000000.0 AS uptime_seconds
  FROM d),
mi AS (
  SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_total_mb, net_recv_total_mb,
    CASE WHEN net_sent_total_mb IS NULL THEN NULL WHEN lag(net_sent_total_mb) OVER w IS NULL THEN 0.0
         ELSE greatest(net_sent_total_mb - lag(net_sent_total_mb) OVER w, 0.0) END AS net_sent_delta_mb,
    CASE WHEN net_recv_total_mb IS NULL THEN NULL WHEN lag(net_recv_total_mb) OVER w IS NULL THEN 0.0
         ELSE greatest(net_recv_total_mb - lag(net_recv_total_mb) OVER w, 0.0) END AS net_recv_delta_mb,
    uptime_seconds, CAST("timestamp" AS DATE) AS day
  FROM n WINDOW w AS (PARTITION BY host ORDER BY id)),
cmp AS (SELECT * FROM mi WHERE cpu_percent IS NOT NULL AND memory_percent IS NOT NULL AND disk_percent IS NOT NULL
    AND net_sent_delta_mb IS NOT NULL AND net_recv_delta_mb IS NOT NULL AND uptime_seconds IS NOT NULL),
fz AS (
  SELECT id,
    (cpu_percent - (SELECT mean FROM scaler_params WHERE position = 0)) / (SELECT scale FROM scaler_params WHERE position = 0) AS z0,
    (memory_percent - (SELECT mean FROM scaler_params WHERE position = 1)) / (SELECT scale FROM scaler_params WHERE position = 1) AS z1,
    (disk_percent - (SELECT mean FROM scaler_params WHERE position = 2)) / (SELECT scale FROM scaler_params WHERE position = 2) AS z2,
    (net_sent_delta_mb - (SELECT mean FROM scaler_params WHERE position = 3)) / (SELECT scale FROM scaler_params WHERE position = 3) AS z3,
    (net_recv_delta_mb - (SELECT mean FROM scaler_params WHERE position = 4)) / (SELECT scale FROM scaler_params WHERE position = 4) AS z4,
    (uptime_seconds - (SELECT mean FROM scaler_params WHERE position = 5)) / (SELECT scale FROM scaler_params WHERE position = 5) AS z5
  FROM cmp),
trees AS (SELECT DISTINCT tree FROM forest_nodes),
walk AS (
  SELECT fz.id, trees.tree, 0 AS node FROM fz, trees
  UNION ALL
  SELECT w.id, w.tree,
         CASE WHEN (CASE n.feature WHEN 0 THEN fz.z0 WHEN 1 THEN fz.z1 WHEN 2 THEN fz.z2
                                   WHEN 3 THEN fz.z3 WHEN 4 THEN fz.z4 ELSE fz.z5 END) <= n.threshold
              THEN 2 * w.node + 1 ELSE 2 * w.node + 2 END
  FROM walk w JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node JOIN fz ON fz.id = w.id
  WHERE n.feature IS NOT NULL),
leaves AS (
  SELECT w.id, n.depth + CASE WHEN n.size <= 1 THEN 0.0 WHEN n.size = 2 THEN 1.0
                              ELSE 2.0 * (ln(n.size - 1.0) + 0.5772156649) - 2.0 * (n.size - 1.0) / n.size END AS h
  FROM walk w JOIN forest_nodes n ON n.tree = w.tree AND n.node = w.node
  WHERE n.feature IS NULL),
mp AS (
  SELECT "offset" AS off, CASE WHEN sample_size <= 1 THEN 0.0 WHEN sample_size = 2 THEN 1.0
                      ELSE 2.0 * (ln(sample_size - 1.0) + 0.5772156649) - 2.0 * (sample_size - 1.0) / sample_size END AS cpsi
  FROM model_params),
fs AS (
  SELECT leaves.id, (CASE WHEN mp.cpsi = 0 THEN 0.5 ELSE pow(2.0, -avg(h) / mp.cpsi) END) - mp.off AS anomaly_score
  FROM leaves, mp GROUP BY leaves.id, mp.cpsi, mp.off),
zsrc AS (SELECT id, z0 AS cpu_zscore, z1 AS memory_zscore, z2 AS disk_zscore, z3 AS net_sent_zscore, z4 AS net_recv_zscore, z5 AS uptime_zscore FROM fz),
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
SELECT mi.id, mi.host, mi."timestamp", anomaly_score, top_driver, explanation
FROM fs JOIN interp USING (id) JOIN mi USING (id) WHERE anomaly_score >= 0.09
