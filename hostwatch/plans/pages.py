"""The data behind each report view, as named lazy DataFrames.

Each ``*_page`` function returns an ordered dict of section name to DataFrame; nothing is computed
until a caller acts on a section. ``as_sections`` folds a page into one long frame of
(section, row as JSON) for export or inspection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.operators import reports as R
from hostwatch.operators import series as SR
from hostwatch.operators.explain import quantile_severity


def with_severity(results: DataFrame) -> DataFrame:
    """Normalized rows; when no severity column exists, grade by score quantiles instead."""
    d = R.normalize_results(results)
    if "severity" not in d.columns:
        d = quantile_severity(d)
    return d


def overview_page(metrics: DataFrame, results: DataFrame) -> dict[str, DataFrame]:
    norm = R.normalize_results(results)
    return {
        "summary": SR.metrics_summary(metrics),
        "recent_window": SR.recent_window(metrics, 7),
        "cpu_series": SR.metric_series(SR.recent_window(metrics, 7), "cpu_percent"),
        "anomaly_rate": R.anomaly_rate(norm),
        "driver_ranking": R.driver_ranking(norm),
        "top_anomalies": R.top_anomalies(norm, 5),
    }


def anomalies_page(results: DataFrame, start=None, end=None, anomalies_only: bool = True,
                   severities=None) -> dict[str, DataFrame]:
    norm = with_severity(results)
    shown = R.explore_anomalies(norm, start, end, anomalies_only, severities)
    return {
        "severity_values": R.severity_values(norm),
        "kpis": R.explorer_kpis(norm, start, end, anomalies_only, severities),
        "driver_ranking": R.driver_ranking(shown),
        "severity_counts": R.severity_counts(shown),
        "score_histogram": R.score_histogram(shown),
        "timeline": R.anomaly_timeline(R.date_range(norm, start, end)),
        "top_anomalies": R.top_anomalies(shown, 10),
        "rows": shown,
    }


def diagnostics_page(results: DataFrame, params: DataFrame) -> dict[str, DataFrame]:
    norm = with_severity(results)
    return {
        "model_summary": R.model_summary(norm, params),
        "score_histogram": R.score_histogram(norm),
        "score_timeline": R.score_timeline(norm),
        "feature_diagnostics": R.feature_diagnostics(norm),
        "driver_frequency": R.driver_frequency(norm, 6),
        "latest_scored": R.latest_scored(norm, 10),
    }


def system_page(metrics: DataFrame, limit_minutes: float = 10.0) -> dict[str, DataFrame]:
    recent = SR.recent_window(metrics, 7)
    # One gap computation feeds both the gap list and the coverage figures.
    gaps = SR.with_gaps(metrics.select("id", "timestamp"))
    return {
        "summary": SR.metrics_summary(metrics),
        "recent_cpu": SR.metric_series(recent, "cpu_percent"),
        "recent_memory": SR.metric_series(recent, "memory_percent"),
        "latest_readings": SR.latest_rows(metrics, 10),
        "health": SR.system_health(metrics),
        "current_reading": SR.current_reading(metrics),
        "gaps": gaps.where(F.col("gap_minutes") > limit_minutes).select("id", "timestamp", "gap_minutes"),
        "coverage": gaps.agg(F.min("timestamp").alias("first_timestamp"),
                             F.max("timestamp").alias("last_timestamp"),
                             F.count_if(F.col("gap_minutes") > limit_minutes).cast("long").alias("gap_count")),
    }


def as_sections(page: dict[str, DataFrame]) -> DataFrame:
    """All sections of a page as (section, position, row) with each row encoded as JSON."""
    parts = []
    for i, (name, df) in enumerate(page.items()):
        parts.append(df.select(F.lit(name).alias("section"), F.lit(i).alias("position"),
                               F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
