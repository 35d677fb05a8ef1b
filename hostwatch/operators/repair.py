"""Repairing and compacting the stored series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import epoch_micros
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_previous
from hostwatch.operators.series import COUNTERS, reset_safe_delta


def repair_series(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The series without double inserts, and with network deltas recomputed in order of time.

    Rows that agree in all but id and deltas are one reading, of which the smallest id stays. Rows without a valid time are left out.
    Repairing a repaired series changes nothing.
    """
    columns = [c for c in S.METRICS_TYPED.fieldNames() if c not in COUNTERS.values()]
    same = [c for c in columns if c != "id"]
    rows = metrics.where(F.col("timestamp").isNotNull()).groupBy(*same).agg(F.min("id").alias("id")).select(*columns)
    bucket = range_bucket(metrics, epoch_micros("timestamp"), rows_per_bucket)
    rows = with_previous(rows, ("host",), ["timestamp", "id"], bucket, list(COUNTERS), prefix="_prev_")
    deltas = {delta: reset_safe_delta(F.col(total), F.col(f"_prev_{total}")) for total, delta in COUNTERS.items()}
    return rows.withColumns(deltas).select(*S.METRICS_TYPED.fieldNames())


HOURS = ("host string, hour_start timestamp_ntz, readings bigint, " + ", ".join(
    f"{c}_sum double, {c}_n bigint, {c}_max double" for c in ("cpu", "memory", "disk")) + ", sent_mb double, recv_mb double")


def hour_sums(rows: DataFrame) -> DataFrame:
    """Per host and ``hour_start``, counts, sums and largest values, which can be added to those of other rows."""
    parts = [f(f"{c}_percent").alias(f"{c}_{name}") for c in ("cpu", "memory", "disk") for name, f in (("sum", F.sum), ("n", F.count), ("max", F.max))]
    return rows.groupBy("host", "hour_start").agg(F.count(F.lit(1)).alias("readings"), *parts, F.sum("net_sent_delta_mb").alias("sent_mb"),
                                                  F.sum("net_recv_delta_mb").alias("recv_mb"))


def add_hour_sums(sums: DataFrame) -> DataFrame:
    """One row per host and hour from several of them."""
    kinds = {c: F.max if c.endswith("_max") else F.sum for c in sums.columns[2:]}
    return sums.groupBy("host", "hour_start").agg(*[f(c).alias(c) for c, f in kinds.items()])


def hour_summaries(sums: DataFrame) -> DataFrame:
    """Readings, means, largest values and traffic of each host and hour."""
    return sums.select("host", "hour_start", "readings", *[x for c in ("cpu", "memory", "disk") for x in (
        F.try_divide(f"{c}_sum", f"{c}_n").alias(f"{c}_mean"), f"{c}_max")], "sent_mb", "recv_mb")
