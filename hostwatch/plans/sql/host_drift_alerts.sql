-- Hosts and weeks (Monday start) whose mean CPU, memory or disk moved by more than 2 points since the last week with values.
WITH m AS (
  SELECT host, CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                    THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS ts, cpu_percent, memory_percent, disk_percent
  FROM metrics), v AS (
  SELECT host, ts, 'cpu_percent' AS metric, cpu_percent AS x FROM m
  UNION ALL SELECT host, ts, 'memory_percent', memory_percent FROM m
  UNION ALL SELECT host, ts, 'disk_percent', disk_percent FROM m), wk AS (
  SELECT host, CAST(date_trunc('week', ts) AS DATE) AS week, metric, avg(x) AS weekly_mean
  FROM v WHERE ts IS NOT NULL AND x IS NOT NULL AND NOT isnan(x) GROUP BY ALL), moved AS (
  SELECT *, lag(weekly_mean) OVER (PARTITION BY host, metric ORDER BY week) AS previous_mean FROM wk)
SELECT host, week, metric, previous_mean, weekly_mean, weekly_mean - previous_mean AS change
FROM moved WHERE abs(weekly_mean - previous_mean) > 2 + 1e-9
