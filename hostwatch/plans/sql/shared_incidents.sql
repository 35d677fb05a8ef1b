-- Hours in which several hosts were flagged together.
WITH r AS (
  SELECT host, top_driver, coalesce(is_anomaly = 1, FALSE) AS flagged, date_trunc('hour', CASE
           WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
           THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END) AS hour_start
  FROM anomaly_results),
c AS (SELECT hour_start, top_driver, count(*) AS n FROM r WHERE flagged AND top_driver IS NOT NULL GROUP BY hour_start, top_driver),
d AS (SELECT hour_start, top_driver, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, top_driver) AS k FROM c)
SELECT r.hour_start, count(DISTINCT host) AS scored_hosts, count(DISTINCT host) FILTER (WHERE flagged) AS flagged_hosts,
       count(*) FILTER (WHERE flagged) AS flagged_readings, list_sort(list(DISTINCT host) FILTER (WHERE flagged)) AS hosts, any_value(d.top_driver) AS top_driver
FROM r LEFT JOIN d ON d.hour_start = r.hour_start AND d.k = 1
WHERE r.hour_start IS NOT NULL GROUP BY r.hour_start HAVING flagged_hosts >= 2
