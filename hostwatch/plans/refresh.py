"""The scheduled run from raw readings to reports, all on one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostwatch.operators.reports import fleet_report
from hostwatch.plans.ingest import ingest_raw_readings
from hostwatch.plans.training import training_job
from hostwatch.sources import exports, tables


def refresh_fleet(spark: SparkSession, raw: DataFrame, warehouse: str, **training) -> DataFrame:
    """Store new readings, train on all stored ones, publish scores and model, export each day as CSV, and report each host.

    Every step reads what the ones before it stored in ``warehouse``, so any other job can be run on that folder, too. A second run
    on the same readings adds none: it replaces results, model and exports, and adds a row to the run log. ``training`` holds
    parameters for :func:`hostwatch.plans.training.training_job`, which fails if no reading is fit to train on.
    """
    ingest_raw_readings(spark, raw, tables.table_path(warehouse, "metrics"))
    metrics = tables.load_metrics(spark, warehouse)
    training_job(spark, metrics, warehouse, **training)
    exports.export_days(metrics, f"{warehouse.rstrip('/')}/daily_exports")
    return fleet_report(metrics, tables.load_results(spark, warehouse))
