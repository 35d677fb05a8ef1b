"""Raw samples to reports: ingest, train and publish, then read the published run back."""

from __future__ import annotations

import os

from hostwatch.operators import reports as R
from hostwatch.operators import series as SR
from hostwatch.plans import ingest as IN
from hostwatch.plans import pages as PG
from hostwatch.plans import training as TR
from hostwatch.sources import store as ST
from hostwatch.sources import tables as TB


def test_raw_to_reports(spark, tmp_dir):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = os.path.join(tmp_dir, "metrics")
    IN.ingest_raw_readings(spark, TB.read_table(spark, wh, "raw_readings"), table)
    metrics = ST.read_metrics_table(spark, table)
    assert metrics.count() == TB.read_table(spark, wh, "raw_readings").select("id").distinct().count()

    run = TR.training_job(spark, metrics, os.path.join(tmp_dir, "runs"), n_estimators=50)
    results = TB.load_results(spark, os.path.join(tmp_dir, "runs"))
    n = results.count()
    flagged = results.where("is_anomaly = 1").count()
    assert n == run.results.count() > 0 and 0 < flagged <= 0.02 * n + 1

    # Reports run on the published results and the typed, day-partitioned table alike.
    assert R.top_anomalies(results, 5).count() == min(5, flagged)
    assert R.driver_ranking(results).count() > 0
    assert SR.fleet_health_coverage(metrics).count() == metrics.select("host").distinct().count()
    for page in (PG.overview_page(metrics, results), PG.anomalies_page(results),
                 PG.diagnostics_page(results, ST.load_model(spark, run.model_path)["model_params"]),
                 PG.system_page(metrics)):
        assert PG.as_sections(page).count() > 0
    log = ST.read_run_log(spark, run.log_path).first()
    assert log.cleaned_rows == n and log.anomalies_detected == flagged
