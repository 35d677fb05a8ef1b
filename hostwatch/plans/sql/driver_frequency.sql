-- The five most common driver phrases among flagged rows.
SELECT top_driver, count(*) AS count FROM anomaly_results WHERE is_anomaly = 1 AND top_driver IS NOT NULL GROUP BY top_driver ORDER BY count DESC, top_driver LIMIT 5
