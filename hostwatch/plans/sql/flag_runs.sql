-- Per host, runs of consecutive flagged readings in (timestamp, id) order with start, end, size and peak score.
WITH r AS (
  SELECT id, host, anomaly_score, coalesce(is_anomaly = 1, FALSE) AS f,
         CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMP) END AS ts
  FROM anomaly_results),
v AS (SELECT *, lag(f) OVER (PARTITION BY host ORDER BY ts, id) AS pf FROM r WHERE ts IS NOT NULL),
s AS (SELECT *, CASE WHEN f AND NOT coalesce(pf, FALSE) THEN 1 ELSE 0 END AS is_start FROM v),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY host ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS run_no FROM s),
k AS (SELECT *, first_value(CASE WHEN is_start = 1 THEN ts END) OVER (PARTITION BY host, run_no ORDER BY ts, id) AS start_ts,
             first_value(CASE WHEN is_start = 1 THEN id END) OVER (PARTITION BY host, run_no ORDER BY ts, id) AS start_id
      FROM g WHERE f)
SELECT host, start_ts AS run_start_time, start_id AS run_start_id, max(ts) AS run_end_time, count(*) AS readings,
       max(anomaly_score) AS peak_score
FROM k GROUP BY host, start_ts, start_id ORDER BY host, run_start_time, run_start_id
