-- The stored model and the rows it scored.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp")
  FROM anomaly_results),
a AS (SELECT count(*) AS rows_scored, count(*) FILTER (WHERE is_anomaly = 1) AS anomalies, max("timestamp") AS latest_timestamp,
             min(anomaly_score) AS score_min, max(anomaly_score) AS score_max FROM r),
p AS (SELECT * FROM model_params LIMIT 1)
SELECT rows_scored, anomalies, CASE WHEN rows_scored = 0 THEN NULL ELSE 100.0 * anomalies / rows_scored END AS anomaly_rate,
  latest_timestamp, score_min, score_max, p.n_estimators, p.sample_size, p.contamination, p.seed,
  ['cpu_percent', 'memory_percent', 'disk_percent', 'net_sent_delta_mb', 'net_recv_delta_mb', 'uptime_seconds'] AS features_used
FROM a LEFT JOIN p ON TRUE
