"""Readings against their own host's last day, and traffic per minute instead of per sample.

A frame of 24 hours that slides over a host's readings would put all of them into one task and add up each day
anew for every row. Instead, time is cut into short ranges. The frame of a reading is then the earlier part of its own range, some
whole ranges, and the later part of the range in which the frame begins. Whole ranges are added up once per host and range;
the two parts are running sums inside a range, to which the range that a day earlier began is brought as a second set of rows.
Nothing is ever subtracted, so sums stay exact over any length of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.functions.timestamps import MICROS_PER_HOUR, epoch_micros, minutes_between
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_previous

PERCENTAGES = ("cpu_percent", "memory_percent", "disk_percent")


def with_trailing_means(df: DataFrame, columns: Sequence[str] = PERCENTAGES, ranges: int = 24, width: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``<column>_before``: the mean of the column's non-null values over the same host's rows in the time before each row's own,
    ``ranges`` ranges of ``width`` microseconds long. Rows at the same time aren't in each other's mean; an empty mean is null.

    Rows need a ``host`` and a non-null ``timestamp``.
    """
    at = epoch_micros("timestamp")
    rows = df.withColumns({"_at": at, "_range": F.floor(at / width), "_own": F.lit(True)})
    # A row leaves the frame when the frame's length has passed; there, a copy of it waits for the rows that come before that.
    leaving = rows.select("host", (F.col("_at") + ranges * width).alias("_at"), (F.col("_range") + ranges).alias("_range"),
                          F.lit(False).alias("_own"), *columns)
    sums = lambda *frame: [f(F.when(own, F.col(c))).over(w) for own, w in frame for c in columns for f in (F.sum, F.count)]
    inside = Window.partitionBy("host", "_range")
    earlier = inside.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    later = inside.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    parts = dict(zip([f"_{part}_{kind}_{c}" for part in ("new", "old") for c in columns for kind in ("sum", "n")],
                     sums((F.col("_own"), earlier), (~F.col("_own"), later)), strict=True))
    running = rows.unionByName(leaving, allowMissingColumns=True).withColumns(parts).where("_own")

    whole = rows.groupBy("host", "_range").agg(*[f(c).alias(f"_{kind}_{c}") for c in columns for kind, f in (("sum", F.sum), ("n", F.count))])
    between = Window.partitionBy("host").orderBy("_range").rangeBetween(1 - ranges, -1)
    names = [f"_{kind}_{c}" for c in columns for kind in ("sum", "n")]
    whole = whole.select("host", "_range", *[F.sum(n).over(between).alias(f"_whole{n}") for n in names])
    total = lambda kind, c: sum((F.coalesce(F.col(f"_{part}_{kind}_{c}"), F.lit(0)) for part in ("new", "old", "whole")), F.lit(0))
    means = {f"{c}_before": F.try_divide(total("sum", c), total("n", c)) for c in columns}
    return running.join(whole, ["host", "_range"], "left").withColumns(means).select(*df.columns, *means)


def _change(column: str):
    """A value's distance from its mean before; within 1e-9 there is none."""
    difference = F.col(column) - F.col(f"{column}_before")
    return F.when(F.abs(difference) <= 1e-9, F.lit(0.0)).otherwise(difference)


def context_features(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Features that tell an odd reading from an odd host: minutes since the host's previous reading in arrival order, network
    traffic per minute, and how far CPU, memory and disk lie from the host's mean over the 24 hours before.

    Readings without a valid time have no row, but still count as the previous reading. Without a previous reading with a valid,
    earlier time, minutes and rates are null.
    """
    rows = metrics.select("id", "host", "timestamp", "net_sent_delta_mb", "net_recv_delta_mb", *PERCENTAGES)
    rows = with_previous(rows, ("host",), ["id"], range_bucket(rows, F.col("id"), rows_per_bucket), ["timestamp"], prefix="_prev_")
    minutes = minutes_between(F.col("_prev_timestamp"), F.col("timestamp"))
    rows = rows.where(F.col("timestamp").isNotNull()).withColumn("minutes", F.when(minutes > 0, minutes))
    return with_trailing_means(rows).select(
        "id", "host", "timestamp", "minutes", (F.col("net_sent_delta_mb") / F.col("minutes")).alias("sent_per_minute"),
        (F.col("net_recv_delta_mb") / F.col("minutes")).alias("recv_per_minute"),
        *[_change(c).alias(c.replace("_percent", "_change")) for c in PERCENTAGES])
