-- All rows of the seven-day window holding the most flagged rows.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp")
  FROM anomaly_results),
v AS (SELECT * FROM r WHERE "timestamp" IS NOT NULL),
sp AS (SELECT min("timestamp") AS t0, max("timestamp") AS t1 FROM v),
k AS (SELECT CAST(range AS BIGINT) AS k FROM sp, range(0, CAST(floor(date_diff('microsecond', sp.t0, sp.t1) / 86400000000.0) AS BIGINT) + 1)),
wc AS (SELECT k.k, count(v.id) AS flags FROM k CROSS JOIN sp LEFT JOIN v ON v.is_anomaly = 1
       AND date_diff('microsecond', sp.t0, v."timestamp") >= k.k * 86400000000
       AND date_diff('microsecond', sp.t0, v."timestamp") < (k.k + 7) * 86400000000 GROUP BY k.k),
best AS (SELECT k FROM wc WHERE flags > 0 ORDER BY flags DESC, k LIMIT 1)
SELECT v.id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_delta_mb, net_recv_delta_mb, uptime_seconds, anomaly_score, is_anomaly, cpu_zscore, memory_zscore, disk_zscore, net_sent_zscore, net_recv_zscore, uptime_zscore, top_driver, driver_count, explanation, anomaly_strength FROM v, sp, best
WHERE date_diff('microsecond', sp.t0, v."timestamp") >= best.k * 86400000000
  AND date_diff('microsecond', sp.t0, v."timestamp") < (best.k + 7) * 86400000000
UNION ALL
SELECT * FROM (SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_delta_mb, net_recv_delta_mb, uptime_seconds, anomaly_score, is_anomaly, cpu_zscore, memory_zscore, disk_zscore, net_sent_zscore, net_recv_zscore, uptime_zscore, top_driver, driver_count, explanation, anomaly_strength FROM v WHERE NOT EXISTS (SELECT 1 FROM best) ORDER BY "timestamp" DESC, id DESC LIMIT 500)
