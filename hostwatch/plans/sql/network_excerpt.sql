-- The last three days of scored rows.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp")
  FROM anomaly_results),
v AS (SELECT * FROM r WHERE "timestamp" IS NOT NULL AND net_sent_delta_mb IS NOT NULL),
mx AS (SELECT max("timestamp") AS t FROM v)
SELECT id, "timestamp", net_sent_delta_mb, anomaly_score, is_anomaly, anomaly_strength, top_driver
FROM v, mx WHERE v."timestamp" >= mx.t - INTERVAL 3 DAY ORDER BY "timestamp", id
