"""Level shifts: when a host's CPU, memory or disk use moved to another level and stayed there.

The detector is a cumulative sum: s = max(0, s + z - slack) at each reading, for z and for -z. Unrolled, s is the running sum of
z - slack minus the smallest value that this sum has had so far (0 at the start). A long series is cut into ranges of time, which run
side by side; each starts from the s that those before it end with.

All series of a host are followed in one pass over its readings, and only the parts of runs that may be long leave it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.functions.timestamps import epoch_micros
from hostwatch.operators.ordered import range_bucket
from hostwatch.session import staged

METRICS = ["cpu_percent", "memory_percent", "disk_percent"]
#: Name, metric, direction and sign of each cumulative sum.
SUMS = [(f"{m}_{d}", m, d, sign) for m in METRICS for d, sign in (("up", 1), ("down", -1))]
#: Readings of a range of time, and of a task. Each becomes up to six rows, which a task sorts, so tasks are kept small.
ROWS_PER_RANGE, ROWS_PER_TASK = 500_000, 200_000
#: Smaller differences of s are taken for rounding errors.
NONE = 1e-9


def _within_ranges(metrics: DataFrame, slack: float, rows_per_bucket: int) -> DataFrame:
    """Each reading with its range of time and, for each sum, the running sum in that range and the smallest one so far."""
    valid = {m: F.when(F.col(m).between(0.0, 100.0), F.col(m)) for m in METRICS}
    values = metrics.where(F.col("timestamp").isNotNull()).select("id", "host", "timestamp", *[v.alias(m) for m, v in valid.items()])
    usual = values.groupBy("host").agg(F.count("*").alias("readings"), *[f(m).alias(f"{m}_{name}") for m in METRICS for name, f in (
        ("usual", F.avg), ("deviation", F.stddev_pop), ("lo", F.min), ("hi", F.max))])
    # A series without any variation has no deviation here, hence no sums.
    usual = staged(usual.select("host", "readings", *[f"{m}_usual" for m in METRICS], *[
        F.when(F.col(f"{m}_lo") < F.col(f"{m}_hi"), F.col(f"{m}_deviation")).alias(f"{m}_deviation") for m in METRICS]), "usual_levels")
    bucket = range_bucket(values, epoch_micros("timestamp"), rows_per_bucket)
    tasks = math.ceil((usual.agg(F.sum("readings")).first()[0] or 1) / ROWS_PER_TASK)
    rows = values.withColumn("bucket", bucket).repartition(tasks, "host", "bucket").join(usual.drop("readings"), "host")
    so_far = Window.partitionBy("host", "bucket").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, 0)
    step = {k: sign * (F.col(m) - F.col(f"{m}_usual")) / F.col(f"{m}_deviation") - slack for k, m, _, sign in SUMS}
    rows = rows.withColumns({f"{k}_sum": F.sum(x).over(so_far) for k, x in step.items()})
    return rows.withColumns({f"{k}_least": F.min(f"{k}_sum").over(so_far) for k in step})


def _starts(rows: DataFrame) -> DataFrame:
    """For each host and range, the s of each sum that the ranges before it end with."""
    place = F.struct("timestamp", "id")
    ranges = rows.groupBy("host", "bucket").agg(*[x for k, *_ in SUMS for x in (
        F.max_by(f"{k}_sum", place).alias(f"{k}_sum"), F.min(f"{k}_least").alias(f"{k}_least"))])
    before = Window.partitionBy("host").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    ranges = ranges.withColumns({f"{k}_before": F.coalesce(F.sum(f"{k}_sum").over(before), zero) for k, *_ in SUMS})
    least = {k: F.min(F.col(f"{k}_before") + F.col(f"{k}_least")).over(before) for k, *_ in SUMS}
    return ranges.select("host", "bucket", *[(F.col(f"{k}_before") - F.least(x, zero)).alias(f"{k}_start") for k, x in least.items()])


def _parts_of_runs(rows: DataFrame, limit: float) -> DataFrame:
    """Runs of s > 0, cut where a range ends: their parts that exceed ``limit`` or go on in another range.

    ``ends`` has the readings at which a part reaches its largest s, with the number and the sum of its values up to there.
    """
    for_range = Window.partitionBy("host", "bucket")
    so_far = for_range.orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, 0)
    start, total = {k: F.col(f"{k}_start") for k, *_ in SUMS}, {k: F.col(f"{k}_sum") for k, *_ in SUMS}
    rows = rows.withColumns({f"{k}_s": start[k] + total[k] - F.least(start[k] + F.col(f"{k}_least"), F.lit(0.0)) for k in start})
    rows = rows.withColumns({f"{k}_zeros": F.count(F.when(F.col(f"{k}_s") <= NONE, 1)).over(so_far) for k in start})
    rows = rows.withColumns({f"{k}_last": F.max(f"{k}_zeros").over(for_range) for k in start})
    each = F.array(*[F.struct(
        F.lit(m).alias("metric"), F.lit(d).alias("direction"), F.col(m).alias("value"), F.col(f"{m}_usual").alias("usual_level"),
        F.col(f"{k}_s").alias("s"), F.col(f"{k}_zeros").alias("zeros"), (F.col(f"{k}_zeros") == F.col(f"{k}_last")).alias("open"),
        ((F.col(f"{k}_zeros") == 0) & (start[k] > NONE)).alias("continued")) for k, m, d, _ in SUMS])
    each = F.filter(each, lambda x: x["value"].isNotNull() & (x["s"] > NONE))
    rows = rows.select("host", "bucket", F.struct("timestamp", "id").alias("place"), F.explode(each).alias("x")).select("host", "bucket", "place", "x.*")

    part = ["host", "bucket", "metric", "direction", "zeros"]
    whole = Window.partitionBy(*part)
    so_far = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"n": F.count("value").over(so_far), "total": F.sum("value").over(so_far), "highest": F.max("s").over(so_far)})
    rows = rows.withColumn("peak", F.max("highest").over(whole))
    # Of readings within a rounding error of the peak, each that exceeds all before it may be the first one near the whole run's peak.
    earlier = F.lag("highest").over(whole.orderBy("place"))
    rows = rows.withColumn("is_end", (F.col("s") >= F.col("peak") - NONE) & (earlier.isNull() | (F.col("s") > earlier)))
    parts = rows.groupBy(*part, "open", "continued", "usual_level", "peak").agg(
        F.min("place").alias("start"), F.min(F.when(F.col("s") > limit + NONE, F.col("place.timestamp"))).alias("detected_at"),
        F.count("value").alias("n"), F.sum("value").alias("total"),
        F.collect_list(F.when(F.col("is_end"), F.struct("place", "s", "n", "total"))).alias("ends"))
    return parts.where(F.col("detected_at").isNotNull() | F.col("open") | F.col("continued"))


def level_shifts(metrics: DataFrame, slack: float = 0.5, limit: float = 10.0, rows_per_bucket: int = ROWS_PER_RANGE) -> DataFrame:
    """A row for each unbroken run of s > 0 in which s exceeds ``limit``: where it started, was detected and reached its peak, the
    number of readings up to the peak, their mean, and the host's usual one.

    ``slack`` and ``limit`` are in deviations of the series. A series holds the values from 0 to 100 with a valid time, in order of
    time; one without any variation has no shifts.
    """
    rows = _within_ranges(metrics, slack, rows_per_bucket)
    parts = staged(_parts_of_runs(rows.join(staged(_starts(rows), "range_starts"), ["host", "bucket"]), limit), "parts_of_runs")
    series = ["host", "metric", "direction"]
    parts = parts.withColumn("run", F.count(F.when(~F.col("continued"), 1)).over(
        Window.partitionBy(*series).orderBy("bucket", "zeros").rowsBetween(Window.unboundedPreceding, 0)))
    run = Window.partitionBy(*series, "run")
    before = run.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({
        "peak": F.max("peak").over(run), "start": F.min("start").over(run), "detected_at": F.min("detected_at").over(run),
        "n_before": F.coalesce(F.sum("n").over(before), F.lit(0)), "total_before": F.coalesce(F.sum("total").over(before), F.lit(0.0))})
    ends = parts.where(F.col("detected_at").isNotNull()).withColumn("e", F.explode("ends")).where(F.col("e.s") >= F.col("peak") - NONE)
    readings = F.col("n_before") + F.col("e.n")
    end = F.struct("e.place", readings.alias("readings"), ((F.col("total_before") + F.col("e.total")) / readings).alias("level"))
    return ends.groupBy(*series, "run", "start", "detected_at", "usual_level").agg(F.min(end).alias("end")).select(
        F.col("start.id").alias("id"), "host", "metric", "direction", F.col("start.timestamp").alias("started_at"), "detected_at",
        F.col("end.place.timestamp").alias("ended_at"), "end.readings", "end.level", "usual_level")
