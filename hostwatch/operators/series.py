"""Operators over the stored time series: counters, gaps, health, summaries and reshaping.

Inputs are typed metrics frames (see :mod:`hostwatch.sources.tables`). Operators that depend on
row order use :func:`hostwatch.operators.ordered.with_previous`, which never puts a whole host (or
the whole table) into one task. ``keys=()`` works on the whole table; ``keys=("host",)`` per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import MICROS_PER_DAY, as_ntz, days_before, epoch_micros, hour_start, minutes_between
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_previous

COUNTERS = {"net_sent_total_mb": "net_sent_delta_mb", "net_recv_total_mb": "net_recv_delta_mb"}


# --- counters ----------------------------------------------------------------------------------

def reset_safe_delta(current: Column, previous: Column) -> Column:
    """max(current - previous, 0); 0 without a previous value; null without a current one."""
    return (F.when(current.isNull(), F.lit(None).cast("double"))
            .when(previous.isNull(), F.lit(0.0))
            .otherwise(F.greatest(current - previous, F.lit(0.0))))


def with_counter_deltas(df: DataFrame, keys: Sequence[str] = ("host",),
                        counters: dict[str, str] = COUNTERS,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, stage_ends: bool = False) -> DataFrame:
    """Add reset-safe deltas of each cumulative counter, per key in ascending ``id`` order.

    Columns named by ``counters`` values are replaced. ``stage_ends`` is as in :func:`hostwatch.operators.ordered.with_previous`.
    """
    bucket = range_bucket(df, F.col("id"), rows_per_bucket)
    prev = with_previous(df, keys, [F.col("id")], bucket, list(counters), prefix="_prev_", stage_ends=stage_ends)
    out = prev.withColumns({
        delta: reset_safe_delta(F.col(total), F.col(f"_prev_{total}")) for total, delta in counters.items()
    })
    return out.drop(*[f"_prev_{t}" for t in counters], "_prev_exists")


def counter_deltas(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Recomputed sent and received deltas per host in arrival (id) order."""
    base = metrics.select("id", "host", *COUNTERS)
    out = with_counter_deltas(base, ("host",), rows_per_bucket=rows_per_bucket)
    return out.select("id", "host", *COUNTERS.values())


def delta_audit(metrics: DataFrame, tolerance: float = 1e-9,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows whose stored deltas disagree with recomputation (beyond ``tolerance``, or one null)."""
    base = metrics.select("id", "host", *COUNTERS,
                          F.col("net_sent_delta_mb").alias("stored_sent"),
                          F.col("net_recv_delta_mb").alias("stored_recv"))
    re = with_counter_deltas(base, ("host",), {"net_sent_total_mb": "recomputed_sent",
                                               "net_recv_total_mb": "recomputed_recv"},
                             rows_per_bucket)

    def differs(a: str, b: str) -> Column:
        x, y = F.col(a), F.col(b)
        return (x.isNull() != y.isNull()) | F.coalesce(F.abs(x - y) > tolerance, F.lit(False))

    return (re.where(differs("stored_sent", "recomputed_sent") | differs("stored_recv", "recomputed_recv"))
            .select("id", "host", "stored_sent", "recomputed_sent", "stored_recv", "recomputed_recv"))


def counter_resets(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per host, how often each counter falls below the host's previous non-null total."""
    hosts = metrics.select("host").distinct()
    # Both counters share the id order, so one bucket function (sized on all rows) serves both.
    bucket = range_bucket(metrics, F.col("id"), rows_per_bucket)
    parts = []
    for total, name in (("net_sent_total_mb", "sent_resets"), ("net_recv_total_mb", "recv_resets")):
        vals = metrics.select("id", "host", total).where(F.col(total).isNotNull())
        prev = with_previous(vals, ("host",), [F.col("id")], bucket, [total], prefix="_prev_")
        parts.append(prev.groupBy("host").agg(
            F.count_if(F.col(total) < F.col(f"_prev_{total}")).alias(name)))
    out = hosts
    for p in parts:
        out = out.join(p, "host", "left")
    return out.select("host", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ("sent_resets", "recv_resets")])


# --- collection gaps ---------------------------------------------------------------------------

def with_gaps(metrics: DataFrame, keys: Sequence[str] = (),
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows with a valid timestamp and ``gap_minutes`` since the previous valid reading of the same
    key in (timestamp, id) order (null on the first)."""
    valid = metrics.where(F.col("timestamp").isNotNull())
    bucket = range_bucket(valid, epoch_micros("timestamp"), rows_per_bucket)
    prev = with_previous(valid, keys, ["timestamp", "id"], bucket, ["timestamp"],
                         prefix="_prev_")
    return prev.withColumn("gap_minutes", minutes_between(F.col("_prev_timestamp"), F.col("timestamp"))) \
        .drop("_prev_timestamp", "_prev_exists")


def collection_gaps(metrics: DataFrame, limit_minutes: float = S.GAP_LIMIT_MINUTES,
                    keys: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Readings that come strictly more than ``limit_minutes`` after the previous valid reading."""
    g = with_gaps(metrics.select("id", *keys, "timestamp"), keys, rows_per_bucket)
    return g.where(F.col("gap_minutes") > limit_minutes).select("id", *keys, "timestamp", "gap_minutes")


def collection_coverage(metrics: DataFrame, limit_minutes: float = S.GAP_LIMIT_MINUTES,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """First and last valid reading time and the number of gaps."""
    g = with_gaps(metrics.select("id", "timestamp"), (), rows_per_bucket)
    return g.agg(F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.count_if(F.col("gap_minutes") > limit_minutes).cast("long").alias("gap_count"))


# --- health and latest readings ------------------------------------------------------------------

def health_status(cpu: Column, memory: Column, disk: Column) -> Column:
    """'Warning' when any value reaches its threshold; null never warns."""
    warn = (F.coalesce(cpu >= S.CPU_WARNING, F.lit(False))
            | F.coalesce(memory >= S.MEMORY_WARNING, F.lit(False))
            | F.coalesce(disk >= S.DISK_WARNING, F.lit(False)))
    return F.when(warn, F.lit("Warning")).otherwise(F.lit("Healthy"))


def _latest(cols: Sequence[str]) -> Column:
    """The row with the largest (timestamp, id); null timestamps only when none is valid."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("timestamp"), F.col("id")))


def system_health(metrics: DataFrame) -> DataFrame:
    """Status from the latest reading: 'Healthy', 'Warning', or 'No data' for an empty table."""
    agg = metrics.agg(F.count(F.lit(1)).alias("n"),
                      _latest(["cpu_percent", "memory_percent", "disk_percent"]).alias("r"))
    return agg.select(
        F.when(F.col("n") == 0, F.lit("No data"))
        .otherwise(health_status(F.col("r.cpu_percent"), F.col("r.memory_percent"), F.col("r.disk_percent")))
        .alias("status"),
        F.col("r.cpu_percent").alias("cpu_percent"),
        F.col("r.memory_percent").alias("memory_percent"),
        F.col("r.disk_percent").alias("disk_percent"),
    )


def current_reading(metrics: DataFrame) -> DataFrame:
    """CPU, memory, disk and uptime of the newest reading with a valid timestamp (no row if none)."""
    cols = ["id", "timestamp", "cpu_percent", "memory_percent", "disk_percent", "uptime_seconds"]
    agg = metrics.where(F.col("timestamp").isNotNull()).agg(_latest(cols).alias("r"))
    return agg.where(F.col("r").isNotNull()).select("r.*")


def host_status(metrics: DataFrame) -> DataFrame:
    """Per host: readings, latest valid time, and health by the latest reading."""
    latest = metrics.groupBy("host").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("latest_timestamp"),
        _latest(["cpu_percent", "memory_percent", "disk_percent"]).alias("r"))
    status = health_status(F.col("r.cpu_percent"), F.col("r.memory_percent"), F.col("r.disk_percent"))
    return latest.select("host", "readings", "latest_timestamp", status.alias("status"))


def fleet_health_coverage(metrics: DataFrame, limit_minutes: float = S.GAP_LIMIT_MINUTES,
                          rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per host: readings, first and last valid time, gap count, and current health."""
    base = metrics.select("id", "host", "timestamp", "cpu_percent", "memory_percent", "disk_percent")
    summary = base.groupBy("host").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        _latest(["cpu_percent", "memory_percent", "disk_percent"]).alias("r"),
    )
    gaps = (with_gaps(base.select("id", "host", "timestamp"), ("host",), rows_per_bucket)
            .groupBy("host").agg(F.count_if(F.col("gap_minutes") > limit_minutes).alias("gap_count")))
    out = summary.join(gaps, "host", "left")
    return out.select(
        "host", "readings", "first_timestamp", "last_timestamp",
        F.coalesce(F.col("gap_count"), F.lit(0)).cast("long").alias("gap_count"),
        health_status(F.col("r.cpu_percent"), F.col("r.memory_percent"), F.col("r.disk_percent")).alias("status"),
        F.col("r.cpu_percent").alias("cpu_percent"),
        F.col("r.memory_percent").alias("memory_percent"),
        F.col("r.disk_percent").alias("disk_percent"),
    )


def latest_rows(df: DataFrame, n: int = 10, ascending: bool = False) -> DataFrame:
    """The newest ``n`` rows by (timestamp, id), or the oldest with ``ascending``; null time last."""
    if ascending:
        order = [F.col("timestamp").asc_nulls_last(), F.col("id").asc()]
    else:
        order = [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]
    return df.orderBy(*order).limit(n)


# --- summaries ---------------------------------------------------------------------------------

def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Row count, latest valid time and average CPU, memory and disk."""
    return metrics.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("timestamp").alias("latest_timestamp"),
        F.avg("cpu_percent").alias("avg_cpu"),
        F.avg("memory_percent").alias("avg_memory"),
        F.avg("disk_percent").alias("avg_disk"),
    )


def time_range(metrics: DataFrame) -> DataFrame:
    """First and last valid reading time."""
    return metrics.agg(F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def daily_host_summary(metrics: DataFrame) -> DataFrame:
    """Per host and calendar day: count, latest time and average CPU, memory and disk."""
    return (metrics.where(F.col("timestamp").isNotNull())
            .groupBy("host", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max("timestamp").alias("latest_timestamp"),
                 F.avg("cpu_percent").alias("avg_cpu"),
                 F.avg("memory_percent").alias("avg_memory"),
                 F.avg("disk_percent").alias("avg_disk")))


# --- time selections ---------------------------------------------------------------------------

def recent_by_clock(df: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Rows with timestamp >= as_of - days (later rows too), oldest first."""
    cutoff = days_before(as_ntz(as_of), days)
    out = df.where(F.col("timestamp") >= cutoff)
    if "day" in df.columns:
        # On the day-partitioned table this prunes whole day folders before any file is opened.
        out = out.where(F.col("day") >= F.to_date(cutoff))
    return out.orderBy("timestamp", "id")


def recent_window(df: DataFrame, days: float = 7) -> DataFrame:
    """Rows within ``days`` of the newest valid timestamp; everything if none is valid."""
    newest = df.agg(F.max("timestamp").alias("t")).select("t").scalar()
    return df.where(newest.isNull() | (F.col("timestamp") >= days_before(newest, days)))


def metric_series(metrics: DataFrame, metric: str = "cpu_percent") -> DataFrame:
    """(id, timestamp, value) of one metric without missing points, oldest first."""
    value = F.nanvl(F.col(metric).cast("double"), F.lit(None).cast("double"))
    return (metrics.select("id", "timestamp", value.alias("value"))
            .where(F.col("timestamp").isNotNull() & F.col("value").isNotNull())
            .orderBy("timestamp", "id"))


def metric_label(column: str) -> str:
    """Display label of a metric column: the configured one, else title-cased words."""
    if column in S.METRIC_LABELS:
        return S.METRIC_LABELS[column]
    return column.replace("_", " ").title()


def metrics_long(metrics: DataFrame, metrics_to_show: Sequence[str] = S.FEATURES) -> DataFrame:
    """Wide to long: (id, timestamp, metric label, value) per chosen metric; null values kept."""
    chosen = [m for m in metrics_to_show if m in metrics.columns]
    wide = metrics.where(F.col("timestamp").isNotNull()).select(
        "id", "timestamp", *[F.col(m).cast("double").alias(metric_label(m)) for m in chosen])
    return wide.unpivot(["id", "timestamp"], [metric_label(m) for m in chosen], "metric", "value")


# --- fleet follow-ups ----------------------------------------------------------------------------

def stale_hosts(metrics: DataFrame, as_of, limit_minutes: float = 60.0) -> DataFrame:
    """Hosts whose newest valid reading is more than ``limit_minutes`` before ``as_of`` (or that have
    no valid reading at all), with how long ago that reading was."""
    clock = as_ntz(as_of)
    last = metrics.groupBy("host").agg(F.max("timestamp").alias("last_timestamp"))
    since = minutes_between(F.col("last_timestamp"), clock)
    return (last.select("host", "last_timestamp", since.alias("minutes_since"))
            .where(F.col("last_timestamp").isNull() | (F.col("minutes_since") > limit_minutes))
            .orderBy(F.col("minutes_since").desc_nulls_first(), "host"))


def counter_reset_reboots(metrics: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per host in arrival order: sent-counter falls that coincide with an uptime fall (a reboot)
    and those without one, and the number of reboots."""
    base = metrics.select("id", "host", "net_sent_total_mb", "uptime_seconds")
    bucket = range_bucket(base, F.col("id"), rows_per_bucket)
    prev = with_previous(base, ("host",), [F.col("id")], bucket, ["net_sent_total_mb", "uptime_seconds"],
                         prefix="_prev_")
    reset = F.coalesce(F.col("net_sent_total_mb") < F.col("_prev_net_sent_total_mb"), F.lit(False))
    reboot = F.coalesce(F.col("uptime_seconds") < F.col("_prev_uptime_seconds"), F.lit(False))
    return (prev.groupBy("host")
            .agg(F.count_if(reset & reboot).alias("resets_with_reboot"),
                 F.count_if(reset & ~reboot).alias("resets_without_reboot"),
                 F.count_if(reboot).alias("reboots"))
            .orderBy("host"))


def week_start(ts: Column) -> Column:
    """Monday of the timestamp's week, as a date."""
    return F.date_sub(F.to_date(ts), (F.dayofweek(ts) + 5) % 7)


def host_baseline_drift(metrics: DataFrame) -> DataFrame:
    """Per host and week: readings and mean CPU, memory and disk, with the change from the host's
    previous week that has readings."""
    weekly = (metrics.where(F.col("timestamp").isNotNull())
              .groupBy("host", week_start(F.col("timestamp")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("cpu_percent").alias("avg_cpu"),
                   F.avg("memory_percent").alias("avg_memory"), F.avg("disk_percent").alias("avg_disk")))
    # One row per host and week: a small table, so a per-host window over it is cheap.
    w = Window.partitionBy("host").orderBy("week_start")
    return weekly.select(
        "host", "week_start", "readings", "avg_cpu", "avg_memory", "avg_disk",
        *[(F.col(c) - F.lag(c).over(w)).alias(c.replace("avg_", "") + "_change")
          for c in ("avg_cpu", "avg_memory", "avg_disk")])


def host_drift_alerts(metrics: DataFrame, limit: float = 2.0) -> DataFrame:
    """Hosts whose weekly mean CPU, memory or disk moved by more than ``limit`` percentage points, up or down, since the
    host's latest earlier week with such values. A move within 1e-9 of the limit is no alert."""
    percentages = ["cpu_percent", "memory_percent", "disk_percent"]
    weekly = (metrics.where(F.col("timestamp").isNotNull())
              .groupBy("host", week_start(F.col("timestamp")).alias("week"))
              .agg(*[F.avg(c).alias(c) for c in percentages])
              .unpivot(["host", "week"], percentages, "metric", "weekly_mean")
              .where(F.col("weekly_mean").isNotNull()))
    before = F.lag("weekly_mean").over(Window.partitionBy("host", "metric").orderBy("week"))
    return (weekly.withColumn("previous_mean", before)
            .withColumn("change", F.col("weekly_mean") - F.col("previous_mean"))
            .where(F.abs("change") > limit + 1e-9)
            .select("host", "week", "metric", "previous_mean", "weekly_mean", "change"))


def disk_forecast(metrics: DataFrame, level: float = S.DISK_WARNING) -> DataFrame:
    """Per host, the straight line that fits its disk use best, and the days until that line reaches ``level``.

    Readings count if they have a valid time and a disk use from 0 to 100. The slope is in percentage points per day. Once the line
    is at the level, no days are left; if it doesn't rise, there is no such day (null). With a single time there is no line.
    """
    days = epoch_micros("timestamp") / F.lit(float(MICROS_PER_DAY))
    y, x = F.col("disk_percent"), F.col("x")
    # Spark adds up distances from running means, so large time values cost no precision.
    fit = (metrics.where(F.col("timestamp").isNotNull() & y.between(0.0, 100.0)).withColumn("x", days).groupBy("host").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("latest_timestamp"), F.min("timestamp").alias("first"),
        F.max("x").alias("last_x"), F.regr_slope(y, x).alias("slope"), F.avg("x").alias("mean_x"), F.avg(y).alias("mean_y")))
    slope = F.when(F.col("first") < F.col("latest_timestamp"), F.when(F.abs("slope") <= 1e-9, 0.0).otherwise(F.col("slope")))
    fit = fit.withColumn("slope_per_day", slope).withColumn(
        "disk_level", F.col("mean_y") + F.col("slope_per_day") * (F.col("last_x") - F.col("mean_x")))
    left = (F.when(F.col("disk_level") >= level - 1e-9, 0.0)
            .when(F.col("slope_per_day") > 0, (level - F.col("disk_level")) / F.col("slope_per_day")))
    return fit.select("host", "readings", "latest_timestamp", "slope_per_day", "disk_level", left.alias("days_left"))


def peer_outliers(metrics: DataFrame, limit: float = 20.0, least_peers: int = 3) -> DataFrame:
    """Hours in which a host's mean CPU, memory or disk use lay more than ``limit`` percentage points from that of its peers.

    Peers are the other hosts with the same role, the part of the name before the first hyphen, and a value in that hour; each counts alike,
    however often it reports, and ``least_peers`` are needed. A distance within 1e-9 of the limit is no outlier.
    """
    percentages = ["cpu_percent", "memory_percent", "disk_percent"]
    hourly = (metrics.where(F.col("timestamp").isNotNull()).groupBy("host", hour_start(F.col("timestamp")).alias("hour_start"))
              .agg(*[F.avg(c).alias(c) for c in percentages]).unpivot(["host", "hour_start"], percentages, "metric", "host_mean")
              .where(F.col("host_mean").isNotNull()).withColumn("role", F.substring_index("host", "-", 1)))
    # The sums of a role in an hour, less the host's own part, give the mean of its peers.
    roles = hourly.groupBy("role", "hour_start", "metric").agg(F.count(F.lit(1)).alias("n"), F.sum("host_mean").alias("total"))
    compared = hourly.join(roles, ["role", "hour_start", "metric"]).where(F.col("n") > least_peers).withColumns(
        {"peers": F.col("n") - 1, "peer_mean": (F.col("total") - F.col("host_mean")) / (F.col("n") - 1)})
    return (compared.withColumn("difference", F.col("host_mean") - F.col("peer_mean")).where(F.abs("difference") > limit + 1e-9)
            .select("host", "hour_start", "metric", "host_mean", "peers", "peer_mean", "difference"))
