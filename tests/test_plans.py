"""Physical-plan checks: the shapes that keep jobs scalable stay in place."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from hostwatch.plans import jobs

# Jobs that build a plan without writing anything (writers and streams are covered elsewhere).
PLANNED = ["metrics_scan", "model_input_scan", "results_scan", "parse_timestamps", "numeric_features",
           "on_minute", "drop_missing", "valid_ranges", "nonnegative_deltas", "clip_ranges", "trim_outliers",
           "clean_metrics", "cleaning_funnel", "normalize_results", "approx_outlier_cuts", "recent_by_clock",
           "recent_window", "flagged_rows", "recent_flagged", "date_range", "explore_anomalies", "metric_series",
           "metrics_long", "anomaly_timeline", "score_timeline", "network_excerpt", "latest_metrics",
           "latest_scored", "top_anomalies", "current_reading", "feature_matrix", "scaler_fit", "standardize",
           "forest_score", "anomaly_strength", "top_driver", "explanation", "quantile_severity",
           "dominant_driver", "approx_severity", "metrics_summary", "time_range", "anomaly_rate",
           "driver_ranking", "driver_frequency", "severity_counts", "severity_values", "feature_diagnostics",
           "score_histogram", "strength_bounds", "run_summary", "model_summary", "explorer_kpis",
           "system_health", "collection_gaps", "collection_coverage", "counter_deltas", "densest_window",
           "display_table", "run_history", "fleet_health_coverage", "host_collection_gaps",
           "strangest_readings", "delta_audit", "counter_resets", "host_anomaly_rates", "daily_host_summary",
           "overview_page", "anomalies_page", "diagnostics_page", "system_page", "stale_hosts",
           "counter_reset_reboots", "host_baseline_drift", "flag_runs", "host_scores", "host_weekly_flags"]

# Only scoring with the forest runs Python on executors among these jobs.
PYTHON_ALLOWED = {"forest_score", "anomaly_strength", "strangest_readings"}

ORDERED_WINDOW_JOBS = ["collection_gaps", "host_collection_gaps", "counter_deltas", "delta_audit",
                       "counter_resets", "fleet_health_coverage", "collection_coverage", "counter_reset_reboots",
                       "flag_runs"]

TOP_K_JOBS = ["latest_metrics", "latest_scored", "top_anomalies", "strangest_readings", "driver_frequency"]


@pytest.fixture(scope="module")
def wh():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan_of(df) -> str:
    """The physical plan text that ``explain()`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_pairwise_joins_and_python_only_where_needed(spark, wh, name):
    plan = plan_of(getattr(jobs, name)(spark, wh))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not re.search(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", ORDERED_WINDOW_JOBS)
def test_row_order_windows_are_bucketed(spark, wh, name):
    plan = plan_of(getattr(jobs, name)(spark, wh))
    windows = [line for line in plan.splitlines() if re.search(r"Window \[(lag|lead)\(", line)]
    assert windows
    # Every window over table rows is partitioned by a range bucket; the only others run over the
    # small table of one row per bucket.
    for line in windows:
        assert "_order_bucket" in line or "_bucket_last" in line, line


@pytest.mark.parametrize("name", TOP_K_JOBS)
def test_top_k_is_bounded(spark, wh, name):
    plan = plan_of(getattr(jobs, name)(spark, wh))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["collection_gaps", "daily_host_summary", "recent_by_clock", "densest_window",
                                  "display_table", "host_baseline_drift", "date_range"])
def test_results_do_not_depend_on_session_time_zone(spark, wh, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append(sorted(map(repr, getattr(jobs, name)(spark, wh).collect())))
        assert got[0] == got[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
