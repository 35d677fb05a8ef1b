"""Upkeep of the stored series: repairing it after late and doubled deliveries, and keeping it small as it grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import days_before, hour_start
from hostwatch.operators.repair import HOURS, add_hour_sums, hour_summaries, hour_sums, repair_series
from hostwatch.sources import store, tables, versions


def repair_table(spark: SparkSession, stored: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Write the repaired series to a new table by day at ``path``, and the rows without a valid time, as they are, to
    ``quarantine``. Returns the repaired table."""
    stored.where(tables.reading_time(stored).isNull()).write.parquet(quarantine)
    repaired = repair_series(tables.typed_metrics(stored)).withColumn("day", F.to_date("timestamp"))
    repaired.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return store.read_metrics_table(spark, path)


def compact_series(spark: SparkSession, new_readings: DataFrame, path: str, keep_days: float = 7) -> DataFrame:
    """Add readings to the compacted series at ``path`` (made if absent) and return its hourly summaries.

    The series keeps the readings of the last ``keep_days`` before its newest one, from a full hour on. Everything older is one row of
    sums per host and hour, to which late readings are added. Summaries and remaining readings are a version of their own,
    so a reading is dropped at the moment in which its summary is there, and a run that fails can be repeated. Readings without a
    valid time are left out.
    """
    folder, version = versions.newest(spark, path)
    readings = new_readings.where("timestamp IS NOT NULL").select(*S.METRICS_TYPED.fieldNames())
    sums = spark.createDataFrame([], HOURS)
    if folder:
        readings = readings.unionByName(spark.read.schema(S.METRICS_TYPED).parquet(f"{folder}/readings"))
        sums = spark.read.schema(HOURS).parquet(f"{folder}/hours")
    cutoff = hour_start(days_before(readings.agg(F.max("timestamp").alias("t")).select("t").scalar(), keep_days))
    readings = readings.withColumns({"hour_start": hour_start(F.col("timestamp")), "_cutoff": cutoff})
    folder = versions.new_folder(path)
    older = hour_sums(readings.where("timestamp < _cutoff"))
    add_hour_sums(sums.unionByName(older)).write.parquet(f"{folder}/hours")
    readings.where("timestamp >= _cutoff").drop("hour_start", "_cutoff").write.parquet(f"{folder}/readings")
    versions.announce(spark, folder, version + 1)
    return hour_summaries(spark.read.schema(HOURS).parquet(f"{folder}/hours"))
