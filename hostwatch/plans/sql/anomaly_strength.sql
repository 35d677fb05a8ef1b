-- Strength labels of stored-model scores.
WITH RECURSIVE m AS (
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
  FROM leaves, mp GROUP BY leaves.id, mp.cpsi, mp.off)
SELECT id, anomaly_score, CASE WHEN anomaly_score >= 0.09 THEN 'strong' WHEN anomaly_score >= 0.05 THEN 'moderate' ELSE 'weak' END AS strength FROM fs
