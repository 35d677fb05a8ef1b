-- CPU over time with each point's flag.
WITH r AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS "timestamp")
  FROM anomaly_results)
SELECT id, "timestamp", cpu_percent AS value, is_anomaly AS anomaly_flag FROM r WHERE "timestamp" IS NOT NULL AND cpu_percent IS NOT NULL ORDER BY "timestamp", id
