-- Per host, the least-squares line of disk use over time and the days until it reaches 85.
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
u AS (SELECT host, "timestamp" AS ts, epoch_us("timestamp") / 86400000000.0 - 20000 AS x, disk_percent AS y
      FROM m WHERE "timestamp" IS NOT NULL AND disk_percent BETWEEN 0 AND 100),
f AS (SELECT host, count(*) AS readings, max(ts) AS latest_timestamp, max(x) AS last_x, avg(x) AS mx, avg(y) AS my,
             CASE WHEN min(ts) < max(ts) THEN covar_pop(y, x) / var_pop(x) END AS s FROM u GROUP BY host),
g AS (SELECT *, CASE WHEN abs(s) <= 1e-9 THEN 0 ELSE s END AS slope_per_day FROM f),
h AS (SELECT *, my + slope_per_day * (last_x - mx) AS disk_level FROM g)
SELECT host, readings, latest_timestamp, slope_per_day, disk_level,
       CASE WHEN disk_level >= 85 - 1e-9 THEN 0 WHEN slope_per_day > 0 THEN (85 - disk_level) / slope_per_day END AS days_left
FROM h
