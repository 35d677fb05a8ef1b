-- Per host: readings, span, gaps and current health.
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
g AS (SELECT host, date_diff('microsecond', lag("timestamp") OVER (PARTITION BY host ORDER BY "timestamp", id), "timestamp") / 60000000.0 AS gap_minutes
      FROM m WHERE "timestamp" IS NOT NULL),
gc AS (SELECT host, count(*) FILTER (WHERE gap_minutes > 10) AS gap_count FROM g GROUP BY host),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY "timestamp" DESC NULLS LAST, id DESC) AS k FROM m) WHERE k = 1),
a AS (SELECT host, count(*) AS readings, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM m GROUP BY host)
SELECT a.host, a.readings, a.first_timestamp, a.last_timestamp, coalesce(gc.gap_count, 0) AS gap_count,
  CASE WHEN coalesce(l.cpu_percent >= 80, FALSE) OR coalesce(l.memory_percent >= 80, FALSE) OR coalesce(l.disk_percent >= 85, FALSE) THEN 'Warning' ELSE 'Healthy' END AS status,
  l.cpu_percent, l.memory_percent, l.disk_percent
FROM a LEFT JOIN gc USING (host) LEFT JOIN l USING (host)
