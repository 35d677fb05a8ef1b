"""Repeated, late and far-out readings, texts in exports, and severities that are all null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators import ordered, reports
from hostwatch.plans.ingest import ingest_raw_readings
from hostwatch.sources import store

START = dt.datetime(2025, 9, 1)


def _raw(spark, rows):
    """Made-up samples of (id, host, MiB sent)."""
    schema = ("id long, host string, timestamp timestamp_ntz, cpu_percent double, memory_percent double, disk_percent double, "
              "bytes_sent long, bytes_recv long, boot_time timestamp_ntz")
    return spark.createDataFrame([(i, host, START + dt.timedelta(minutes=i), 1.0, 1.0, 1.0, int(mib * S.BYTES_PER_MIB), 0, START)
                                  for i, host, mib in rows], schema)


def _deltas(spark, path):
    return {r["id"]: r["net_sent_delta_mb"] for r in store.read_metrics_table(spark, path).collect()}


def test_repeated_old_id_leaves_deltas_right(spark, tmp_dir):
    ingest_raw_readings(spark, _raw(spark, [(1, "a", 10), (2, "b", 20)]), tmp_dir + "/m")
    ingest_raw_readings(spark, _raw(spark, [(1, "a", 10), (3, "a", 15), (4, "b", 27)]), tmp_dir + "/m")
    assert _deltas(spark, tmp_dir + "/m") == {1: 0.0, 2: 0.0, 3: 5.0, 4: 7.0}


def test_late_hosts_and_late_ids_continue(spark, tmp_dir):
    ingest_raw_readings(spark, _raw(spark, [(10, "a", 10), (20, "a", 30)]), tmp_dir + "/m")
    ingest_raw_readings(spark, _raw(spark, [(5, "b", 1), (15, "a", 18)]), tmp_dir + "/m")
    ingest_raw_readings(spark, _raw(spark, [(7, "b", 8), (25, "a", 31)]), tmp_dir + "/m")
    assert _deltas(spark, tmp_dir + "/m") == {10: 0.0, 20: 20.0, 5: 0.0, 15: 8.0, 7: 7.0, 25: 1.0}


def test_one_far_value_does_not_fill_a_bucket(spark):
    df = spark.range(100_000).select((F.col("id") + 10_000_000).alias("v")).union(spark.range(1).select(F.lit(0).alias("v")))
    sizes = df.groupBy(ordered.range_bucket(df, F.col("v"), 5_000)).count().agg(F.max("count")).first()[0]
    assert sizes <= 7_500


def test_all_null_severities_stay(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/anomaly_results.parquet").where("is_anomaly = 1").limit(2)
    rows = rows.withColumn("anomaly_strength", F.lit(None).cast("string"))
    from hostwatch.sources.tables import typed_results
    typed = typed_results(rows)
    assert reports.explore_anomalies(typed).count() == 2
    assert reports.explorer_kpis(typed).first()["rows_displayed"] == 2
