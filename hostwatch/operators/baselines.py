"""What is normal for each host at each hour of the week, kept as sketches to which new readings can be added.

A sketch holds a bounded sample of a group's values by rank. Sketches of parts of the readings merge into
the sketch of all, so a group of any size is pre-aggregated where its rows are, and old readings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.sources import versions

GROUP = ["host", "weekday", "hour", "metric"]
SKETCHES = "host string, weekday int, hour int, metric string, sketch binary"
#: Size of a sketch. Its rank error is about 0.3 %, well below the 1 % that quantiles may be off.
SKETCH_SIZE = 1000
QUANTILES = {"low": 0.05, "median": 0.5, "high": 0.95}


def sketch_hours(metrics: DataFrame) -> DataFrame:
    """A sketch of the CPU, memory and disk values of each host, weekday (1 is Monday) and hour. Rows without a valid time are left out."""
    percentages = ["cpu_percent", "memory_percent", "disk_percent"]
    time = F.col("timestamp")
    rows = metrics.where(time.isNotNull()).select("host", (F.weekday(time) + 1).alias("weekday"), F.hour(time).alias("hour"), *percentages)
    values = rows.unpivot(["host", "weekday", "hour"], percentages, "metric", "value").where(F.col("value").isNotNull())
    return values.groupBy(*GROUP).agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def add_readings(spark: SparkSession, metrics: DataFrame, store: str) -> DataFrame:
    """Add readings to the baselines kept at ``store`` (made if absent) and return the sketches of all readings so far."""
    sketches = sketch_hours(metrics)
    before, version = versions.read_version(spark, store, SKETCHES)
    if before is not None:
        sketches = before.unionByName(sketches).groupBy(*GROUP).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return versions.write_version(sketches, store, version + 1)


def baselines(sketches: DataFrame) -> DataFrame:
    """Per host, weekday, hour and metric: the number of values and their 0.05, 0.5 and 0.95 quantiles, off by at most 0.01 in rank."""
    return sketches.select(*GROUP, F.kll_sketch_get_n_double("sketch").alias("readings"),
                           *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
