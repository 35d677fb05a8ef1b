-- The run log, newest first.
SELECT run_id,
  CASE WHEN regexp_full_match(trim(trained_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(trained_at) AS TIMESTAMP) END AS trained_at,
  model_name, raw_rows, cleaned_rows, removed_rows, anomalies_detected, contamination, score_min, score_max,
  TRY_CAST(features_used AS VARCHAR[]) AS features_used, top_anomaly_driver, notes
FROM training_runs ORDER BY trained_at DESC NULLS LAST, run_id DESC
