-- Per host and week (Monday start): scored rows, flagged rows and the change from the host's previous week.
WITH r AS (
  SELECT host, is_anomaly,
         CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS ts
  FROM anomaly_results),
wk AS (
  SELECT host, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS row_count,
         count(*) FILTER (WHERE is_anomaly = 1) AS anomalies
  FROM r WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT host, week_start, row_count, anomalies,
       anomalies - lag(anomalies) OVER (PARTITION BY host ORDER BY week_start) AS anomaly_change
FROM wk
