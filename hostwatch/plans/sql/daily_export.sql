-- The export of the last calendar day with readings, timestamps as stored.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                 THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS ts
  FROM metrics),
d AS (SELECT CAST(max(ts) AS DATE) AS day FROM p)
SELECT id, host, "timestamp", cpu_percent, memory_percent, disk_percent, net_sent_total_mb, net_recv_total_mb,
       net_sent_delta_mb, net_recv_delta_mb, uptime_seconds
FROM p, d WHERE p.ts >= CAST(d.day AS TIMESTAMP) AND p.ts < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY
