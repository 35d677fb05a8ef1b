"""Every job that has reference SQL beside it must return the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hostwatch.plans import jobs
from tests.compare import assert_same_rows, duck

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))

# Jobs whose output order is part of their meaning and fully determined by their sort keys.
ORDERED = {"metrics_scan", "model_input_scan", "results_scan", "flagged_rows", "recent_flagged",
           "latest_metrics", "latest_scored", "top_anomalies", "metric_series", "anomaly_timeline",
           "score_timeline", "network_excerpt", "driver_ranking", "driver_frequency", "severity_counts",
           "severity_values", "score_histogram", "host_anomaly_rates", "run_history", "recent_by_clock",
           "explore_anomalies", "strangest_readings", "stale_hosts", "counter_reset_reboots", "flag_runs"}



@pytest.mark.parametrize("warehouse", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, warehouse):
    wh = os.path.join(os.environ["TEST_DATA_DIR"], warehouse)
    got = getattr(jobs, name)(spark, wh).toPandas()
    want = duck(wh).execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(got, want, ordered=name in ORDERED)
