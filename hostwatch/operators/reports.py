"""Reports over scored rows: the data behind the overview, explorer and diagnostics views.

Scored rows arrive typed (see :func:`hostwatch.sources.tables.typed_results`). Reports that use the
report vocabulary (``anomaly_flag``, ``severity``, ``dominant_driver``) call
:func:`normalize_results` first. Every aggregate is global or grouped by one column, so each is a
partial plus a final aggregate; table-wide statistics reach the rows as scalar subqueries, never
through a join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch import schema as S
from hostwatch.functions.timestamps import (MICROS_PER_DAY, as_ntz, days_before, epoch_micros,
                                            hour_start, parse_result_timestamp)
from hostwatch.operators.explain import sample_z, scalars, with_table_stats
from hostwatch.operators.ordered import DEFAULT_ROWS_PER_BUCKET, range_bucket, with_previous
from hostwatch.operators.scaling import scaler_fit
from hostwatch.operators.series import host_status, week_start

RENAMES = {"is_anomaly": "anomaly_flag", "anomaly_strength": "severity", "top_driver": "dominant_driver"}


# --- normalisation and selections ---------------------------------------------------------------

def normalize_results(df: DataFrame) -> DataFrame:
    """Report names and types: flag, severity and dominant driver; parsed time, numeric score."""
    renames = {a: b for a, b in RENAMES.items() if a in df.columns and b not in df.columns}
    d = df.withColumnsRenamed(renames) if renames else df
    if "timestamp" in d.columns and not isinstance(d.schema["timestamp"].dataType, T.TimestampNTZType):
        d = d.withColumn("timestamp", parse_result_timestamp("timestamp"))
    if "anomaly_score" in d.columns and not isinstance(d.schema["anomaly_score"].dataType, T.DoubleType):
        d = d.withColumn("anomaly_score", F.col("anomaly_score").try_cast("double"))
    return d


def flag_column(df: DataFrame) -> str:
    return "anomaly_flag" if "anomaly_flag" in df.columns else "is_anomaly"


def flagged_rows(results: DataFrame) -> DataFrame:
    """Rows flagged as anomalies, newest first."""
    return (results.where(F.col(flag_column(results)) == 1)
            .orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").asc()))


def recent_flagged(results: DataFrame, as_of, days: float = 7) -> DataFrame:
    """Flagged rows with timestamp >= as_of - days, newest first."""
    cutoff = days_before(as_ntz(as_of), days)
    return (results.where((F.col(flag_column(results)) == 1) & (F.col("timestamp") >= cutoff))
            .orderBy(F.col("timestamp").desc(), F.col("id").asc()))


def _as_date(v):
    if isinstance(v, _dt.datetime):
        return v.date()
    if isinstance(v, str):
        return _dt.date.fromisoformat(v[:10])
    return v


def date_range(results: DataFrame, start=None, end=None) -> DataFrame:
    """Normalized rows with a time whose calendar date lies in [start, end]; a missing bound is open."""
    d = normalize_results(results).where(F.col("timestamp").isNotNull())
    if start is not None:
        d = d.where(F.col("timestamp") >= F.lit(_as_date(start)).cast("timestamp_ntz"))
    if end is not None:
        d = d.where(F.col("timestamp") < F.lit(_as_date(end) + _dt.timedelta(days=1)).cast("timestamp_ntz"))
    return d


def explore_anomalies(results: DataFrame, start=None, end=None, anomalies_only: bool = True,
                      severities: Sequence[str] | None = None) -> DataFrame:
    """The explorer's displayed rows: date range, flagged only by default, then a severity list.

    ``severities=None`` selects every non-null severity present after the first two filters, which
    drops null severities unless there are no others; an empty list means no severity filter.
    """
    d = date_range(results, start, end)
    if anomalies_only:
        d = d.where(F.col("anomaly_flag") == 1)
    if severities is None:
        graded = scalars(d.agg(F.count("severity").alias("n")))["n"]
        d = d.where(F.col("severity").isNotNull() | (graded == 0))
    elif len(severities) > 0:
        d = d.where(F.col("severity").isin(list(severities)))
    return d.orderBy(F.col("timestamp").desc(), F.col("id").asc())


def explorer_kpis(results: DataFrame, start=None, end=None, anomalies_only: bool = True,
                  severities: Sequence[str] | None = None) -> DataFrame:
    """Rows, flagged count, rate and latest time in the date range, and rows displayed."""
    d = date_range(results, start, end)
    shown = F.lit(True)
    if anomalies_only:
        shown = shown & F.coalesce(F.col("anomaly_flag") == 1, F.lit(False))
    if severities:
        shown = shown & F.coalesce(F.col("severity").isin(list(severities)), F.lit(False))
    agg = d.agg(F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("anomaly_flag") == 1).alias("anomaly_count"),
                F.max("timestamp").alias("latest_timestamp"),
                F.count_if(shown & F.col("severity").isNotNull()).alias("_graded"),
                F.count_if(shown).alias("_shown"))
    displayed = F.col("_shown")
    if severities is None:
        displayed = F.when(F.col("_graded") > 0, F.col("_graded")).otherwise(displayed)
    return agg.select("total_rows", "anomaly_count",
                      F.try_divide(F.col("anomaly_count") * 100.0, F.col("total_rows")).alias("anomaly_rate"),
                      "latest_timestamp", displayed.alias("rows_displayed"))


def severity_values(results: DataFrame) -> DataFrame:
    """Distinct non-null severity texts, sorted."""
    d = normalize_results(results)
    return d.select("severity").where(F.col("severity").isNotNull()).distinct().orderBy("severity")


def _metric_points(df: DataFrame, value: str, flag: str, out_value: str) -> DataFrame:
    return (df.where(F.col("timestamp").isNotNull() & F.col(value).isNotNull())
            .select("id", "timestamp", F.col(value).alias(out_value), F.col(flag).alias("anomaly_flag"))
            .orderBy("timestamp", "id"))


def anomaly_timeline(results: DataFrame, metric: str | None = None) -> DataFrame:
    """(id, timestamp, value, anomaly_flag) of a metric; defaults to the first of CPU, memory, disk."""
    d = normalize_results(results)
    if metric is None:
        metric = next((m for m in ("cpu_percent", "memory_percent", "disk_percent") if m in d.columns), None)
        if metric is None:
            raise ValueError("no CPU, memory or disk column to plot")
    return _metric_points(d, metric, "anomaly_flag", "value")


def score_timeline(results: DataFrame) -> DataFrame:
    """(id, timestamp, anomaly_score, anomaly_flag) over time."""
    d = normalize_results(results)
    return _metric_points(d, "anomaly_score", "anomaly_flag", "anomaly_score")


def network_excerpt(results: DataFrame, days: float = 3) -> DataFrame:
    """Rows of the last ``days`` of data with sent traffic, flag, strength and driver."""
    d = results.where(F.col("timestamp").isNotNull() & F.col("net_sent_delta_mb").isNotNull())
    newest = d.agg(F.max("timestamp").alias("t")).select("t").scalar()
    return (d.where(F.col("timestamp") >= days_before(newest, days))
            .select("id", "timestamp", "net_sent_delta_mb", "anomaly_score", "is_anomaly",
                    "anomaly_strength", "top_driver")
            .orderBy("timestamp", "id"))


def top_anomalies(results: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` flagged rows with the highest score (null last, ties by id)."""
    return (results.where(F.col(flag_column(results)) == 1)
            .orderBy(F.col("anomaly_score").desc_nulls_last(), F.col("id").asc())
            .limit(n))


def latest_scored(results: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` scored rows, flagged or not."""
    return results.orderBy(F.col("timestamp").desc_nulls_last(), F.col("id").desc()).limit(n)


# --- aggregates --------------------------------------------------------------------------------

def anomaly_rate(results: DataFrame) -> DataFrame:
    """Flagged count and its percentage of all rows (null when there are no rows)."""
    flag = flag_column(results)
    agg = results.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(flag) == 1).alias("anomaly_count"))
    return agg.select("anomaly_count",
                      F.try_divide(F.col("anomaly_count") * 100.0, F.col("_n")).alias("anomaly_rate"))


def host_anomaly_rates(results: DataFrame) -> DataFrame:
    """Per host: rows, flagged rows, their share and the highest score."""
    flag = flag_column(results)
    return (results.groupBy("host")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col(flag) == 1).alias("anomalies"),
                 F.max("anomaly_score").alias("max_score"))
            .select("host", "row_count", "anomalies",
                    (F.col("anomalies") * 100.0 / F.col("row_count")).alias("anomaly_rate"), "max_score")
            .orderBy(F.col("anomaly_rate").desc(), F.col("host").asc()))


def driver_ranking(results: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Per feature, mean |z| of flagged rows against the whole input's mean and sample deviation."""
    present = [f for f in features if f in results.columns]
    if not present:
        return results.sparkSession.createDataFrame([], "feature string, avg_abs_zscore double")
    flag = flag_column(results)
    aggs = [F.avg(F.when(F.col(flag) == 1, F.abs(sample_z(i, f)))).alias(f) for i, f in enumerate(present)]
    wide = with_table_stats(results, present).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                              F.col(f).alias("avg_abs_zscore")) for i, f in enumerate(present)])
    return (wide.select(F.explode(rows).alias("r")).select("r.*")
            .where(F.col("avg_abs_zscore").isNotNull())
            .orderBy(F.col("avg_abs_zscore").desc(), F.col("position").asc())
            .select("feature", "avg_abs_zscore"))


def driver_frequency(results: DataFrame, n: int = 5, driver: str | None = None) -> DataFrame:
    """The ``n`` most common driver phrases among flagged rows, with their counts."""
    if driver is None:
        driver = "top_driver" if "top_driver" in results.columns else "dominant_driver"
    flag = flag_column(results)
    return (results.where((F.col(flag) == 1) & F.col(driver).isNotNull())
            .groupBy(F.col(driver).alias("top_driver")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("top_driver").asc())
            .limit(n))


def severity_counts(results: DataFrame) -> DataFrame:
    """Rows per exact severity text, null included, largest first."""
    d = normalize_results(results)
    return (d.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("severity").asc_nulls_last()))


def round_half_even_binary(x: Column, decimals: int) -> Column:
    """Round by the exact binary value of a double (2.675 gives 2.67 at two decimals)."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")


def feature_diagnostics(results: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Per feature: overall, normal and anomaly means, their difference and a pattern."""
    present = [f for f in features if f in results.columns]
    flag = flag_column(results)
    aggs = []
    for i, f in enumerate(present):
        aggs += [F.avg(f).alias(f"o{i}"), F.avg(F.when(F.col(flag) == 0, F.col(f))).alias(f"n{i}"),
                 F.avg(F.when(F.col(flag) == 1, F.col(f))).alias(f"a{i}")]
    wide = results.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                              F.col(f"o{i}").alias("o"), F.col(f"n{i}").alias("nm"),
                              F.col(f"a{i}").alias("a")) for i, f in enumerate(present)])
    long = wide.select(F.explode(rows).alias("r")).select("r.*")
    diff = F.col("a") - F.col("nm")
    return long.select(
        "feature",
        round_half_even_binary(F.col("o"), 3).alias("overall_mean"),
        round_half_even_binary(F.col("nm"), 3).alias("normal_mean"),
        round_half_even_binary(F.col("a"), 3).alias("anomaly_mean"),
        round_half_even_binary(diff, 3).alias("difference_vs_normal"),
        F.when(diff.isNull(), "Not enough data").when(diff > 0, "Higher in anomalies")
        .when(diff < 0, "Lower in anomalies").otherwise("Similar").alias("pattern"),
    )


def score_histogram(results: DataFrame, bins: int = 40, score: str = "anomaly_score") -> DataFrame:
    """Non-null scores in exactly ``bins`` equal-width bins, empty bins included."""
    spark = results.sparkSession
    s = results.select(F.col(score).alias("x")).where(F.col("x").isNotNull())
    raw = s.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = (raw.select(F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                         F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
              .select("lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w")))
    # The bounds travel as one struct-valued scalar subquery, attached as a column.
    packed = bounds.select(F.struct("lo", "w")).scalar()
    lo, w = F.col("_b.lo"), F.col("_b.w")
    counts = (s.withColumn("_b", packed)
              .select(F.least(F.floor((F.col("x") - lo) / w) + 1, F.lit(bins)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    # The grid has one row per bin (a fixed, small number); it is empty when no score exists.
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_b", packed).where(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def strength_bounds(results: DataFrame, strength: str | None = None) -> DataFrame:
    """Highest score per lower-cased strength label among weak, moderate and strong."""
    if strength is None:
        strength = "anomaly_strength" if "anomaly_strength" in results.columns else "severity"
    label = F.lower(F.col(strength))
    return (results.where(label.isin("weak", "moderate", "strong"))
            .groupBy(label.alias("label")).agg(F.max("anomaly_score").alias("max_score"))
            .orderBy("label"))


def run_summary(raw_rows, cleaned_rows, results: DataFrame) -> DataFrame:
    """Counts, score range and strengths among flagged rows of one run.

    ``raw_rows`` and ``cleaned_rows`` are one-row frames with a ``n`` column (or ints).
    """
    flag = flag_column(results)
    strength = "anomaly_strength" if "anomaly_strength" in results.columns else "severity"
    flagged = F.col(flag) == 1
    agg = results.agg(
        F.count_if(flagged).alias("anomalies"),
        F.min("anomaly_score").alias("score_min"), F.max("anomaly_score").alias("score_max"),
        *[F.count_if(flagged & (F.col(strength) == s)).alias(s) for s in ("strong", "moderate", "weak")],
    )
    raw = raw_rows.select("n").scalar() if isinstance(raw_rows, DataFrame) else F.lit(raw_rows)
    clean = cleaned_rows.select("n").scalar() if isinstance(cleaned_rows, DataFrame) else F.lit(cleaned_rows)
    return agg.select(raw.cast("long").alias("raw_rows"), clean.cast("long").alias("cleaned_rows"),
                      (raw - clean).cast("long").alias("removed_rows"),
                      F.col("anomalies").cast("long"), "score_min", "score_max",
                      *[F.col(s).cast("long") for s in ("strong", "moderate", "weak")])


def model_summary(results: DataFrame, params: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Rows scored, flagged count and rate, latest time, score range and model parameters."""
    flag = flag_column(results)
    present = [f for f in features if f in results.columns]
    agg = results.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col(flag) == 1).alias("anomalies"),
        F.max("timestamp").alias("latest_timestamp"),
        F.min("anomaly_score").alias("score_min"), F.max("anomaly_score").alias("score_max"),
    )
    # Parameters come from a one-row table; an empty one gives nulls.
    p = scalars(params.select("n_estimators", "sample_size", "contamination", "seed").limit(1))
    return agg.select("rows_scored", "anomalies",
                      F.try_divide(F.col("anomalies") * 100.0, F.col("rows_scored")).alias("anomaly_rate"),
                      "latest_timestamp", "score_min", "score_max",
                      p["n_estimators"].cast("int").alias("n_estimators"),
                      p["sample_size"].cast("int").alias("sample_size"),
                      p["contamination"].cast("double").alias("contamination"),
                      p["seed"].cast("long").alias("seed"),
                      F.array(*[F.lit(f) for f in present]).cast("array<string>").alias("features_used"))


# --- densest window ----------------------------------------------------------------------------

def densest_window(results: DataFrame, days: int = 7, fallback_rows: int = 500) -> DataFrame:
    """All rows of the ``days``-long window, stepped daily from the first reading, holding the most
    flagged rows (earliest on a tie); the latest ``fallback_rows`` rows when nothing is flagged."""
    flag = flag_column(results)
    valid = results.where(F.col("timestamp").isNotNull())
    span = scalars(valid.agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    last_k = F.floor((epoch_micros(span["t1"]) - epoch_micros(span["t0"])) / F.lit(MICROS_PER_DAY))
    offset = epoch_micros("timestamp") - epoch_micros(span["t0"])
    # Flags per day offset (one row per day of the span), then per window: a flag on day d counts
    # for windows d - days + 1 .. d that exist.
    per_day = (valid.where(F.col(flag) == 1)
               .groupBy(F.floor(offset / F.lit(MICROS_PER_DAY)).alias("_d")).agg(F.count(F.lit(1)).alias("_c")))
    per_window = (per_day
                  .select(F.explode(F.sequence(F.greatest(F.col("_d") - days + 1, F.lit(0)),
                                               F.least(F.col("_d"), last_k))).alias("_k"), "_c")
                  .groupBy("_k").agg(F.sum("_c").alias("_flags")))
    best = per_window.agg(
        F.min_by("_k", F.struct((-F.col("_flags")).alias("f"), F.col("_k").alias("k"))).alias("k")).select("k").scalar()
    lo = best * F.lit(MICROS_PER_DAY)
    in_window = valid.where(best.isNotNull() & (offset >= lo) & (offset < lo + F.lit(days * MICROS_PER_DAY)))
    # Fallback when nothing is flagged: a bounded top-k of the latest rows. The condition comes
    # first, so when a window exists every row is dropped before any sorting.
    latest = (valid.where(best.isNull())
              .orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(fallback_rows))
    return in_window.unionByName(latest).orderBy("timestamp", "id")


# --- incidents -----------------------------------------------------------------------------------

def flag_runs(results: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Per host, runs of consecutive flagged readings in (timestamp, id) order: start, end, number
    of readings and peak score. Rows without a timestamp are left out.

    A run starts at a flagged row whose previous row of the host is not flagged. Each flagged row
    belongs to the latest start at or before it: a running maximum inside each (host, time range)
    partition, continued from earlier ranges through a table with one row per (host, range), so a
    busy host is never one task.
    """
    flag = flag_column(results)
    rows = results.where(F.col("timestamp").isNotNull()).select(
        "id", "host", "timestamp", "anomaly_score", F.coalesce(F.col(flag) == 1, F.lit(False)).alias("_f"))
    bucket = range_bucket(rows, epoch_micros("timestamp"), rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)
    prev = with_previous(rows, ("host",), [F.col("timestamp"), F.col("id")], bucket, ["_f"], prefix="_prev")
    start = F.when(F.col("_f") & ~F.coalesce(F.col("_prev_f"), F.lit(False)),
                   F.struct(F.col("timestamp").alias("t"), F.col("id").alias("i")))
    d = prev.withColumn("_bucket", bucket).withColumn("_start", start)
    inside = (Window.partitionBy("host", "_bucket").orderBy("timestamp", "id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_run_in_bucket", F.max("_start").over(inside))
    # Latest start in earlier ranges of the same host: one row per (host, range), then a prefix max.
    per_bucket = d.groupBy(F.col("host").alias("_h"), F.col("_bucket").alias("_b")).agg(
        F.max("_start").alias("_bucket_start"))
    earlier = Window.partitionBy("_h").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_h", "_b", F.max("_bucket_start").over(earlier).alias("_carried"))
    d = d.join(carry, (d["host"] == carry["_h"]) & (d["_bucket"] == carry["_b"]), "left")
    run = F.coalesce(F.col("_run_in_bucket"), F.col("_carried"))
    flagged = d.where("_f").withColumn("_run", F.greatest(run, F.col("_carried")))
    return (flagged.groupBy("host", F.col("_run.t").alias("run_start_time"), F.col("_run.i").alias("run_start_id"))
            .agg(F.max("timestamp").alias("run_end_time"), F.count(F.lit(1)).alias("readings"),
                 F.max("anomaly_score").alias("peak_score"))
            .orderBy("host", "run_start_time", "run_start_id"))


def host_scores(results: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per host: scored rows, flagged rows, the host's share of all flagged rows, and score
    quantiles, to find hosts a fleet-wide model over- or under-flags.

    Quantiles come from ``percentile_approx`` sketches (rank error at most rows / ``accuracy``),
    which merge across partitions, so a host holding a third of the table never needs all of its
    scores in one buffer.
    """
    flag = flag_column(results)
    flagged = F.coalesce(F.col(flag) == 1, F.lit(False))
    total = results.agg(F.count_if(flagged).alias("t")).select("t").scalar()
    per_host = results.groupBy("host").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(flagged).alias("anomalies"),
        F.percentile_approx("anomaly_score", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}_score" for q in quantiles]
    return (per_host.select("host", "row_count", "anomalies",
                            F.try_divide(F.col("anomalies") * 100.0, total).alias("share_of_anomalies"),
                            *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
            .orderBy(F.col("share_of_anomalies").desc_nulls_last(), "host"))


def host_weekly_flags(results: DataFrame) -> DataFrame:
    """Per host and week (Monday start): scored rows, flagged rows and the change in flagged rows
    from the host's previous week with scored rows, to see whether a host's anomalies are growing."""
    flag = flag_column(results)
    weekly = (results.where(F.col("timestamp").isNotNull())
              .groupBy("host", week_start(F.col("timestamp")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_if(F.coalesce(F.col(flag) == 1, F.lit(False))).alias("anomalies")))
    # One row per host and week: a small table, so a per-host window over it is cheap.
    w = Window.partitionBy("host").orderBy("week_start")
    return weekly.select("host", "week_start", "row_count", "anomalies",
                         (F.col("anomalies") - F.lag("anomalies").over(w)).alias("anomaly_change"))


def fleet_report(metrics: DataFrame, results: DataFrame) -> DataFrame:
    """Per host: readings, latest time and health, and how many of its readings were scored and flagged."""
    scored = results.groupBy("host").agg(F.count(F.lit(1)).alias("scored_rows"), F.count_if(F.col("is_anomaly") == 1).alias("anomalies"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return host_status(metrics).join(scored, "host", "left").select(
        "host", "readings", "latest_timestamp", "status", count("scored_rows").alias("scored_rows"), count("anomalies").alias("anomalies"),
        F.try_divide(100.0 * F.col("anomalies"), F.col("scored_rows")).alias("anomaly_rate"))


def shared_incidents(results: DataFrame) -> DataFrame:
    """Clock hours in which at least two hosts had flagged readings: hosts with any reading, hosts and readings flagged, the
    flagged hosts by name, and the most frequent driver among them (ties to the first by name, null if none is known)."""
    flagged = F.col("is_anomaly") == 1
    hours = results.where(F.col("timestamp").isNotNull()).select(
        hour_start(F.col("timestamp")).alias("hour_start"), "host", "top_driver", F.coalesce(flagged, F.lit(False)).alias("flagged"))
    # First one row per hour, host and driver, so that a busy hour or host moves few rows.
    counts = hours.groupBy("hour_start", "host", "top_driver").agg(F.count_if("flagged").alias("n"))
    hosts = counts.groupBy("hour_start", "host").agg(F.sum("n").alias("n")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("scored_hosts"), F.count_if(F.col("n") > 0).alias("flagged_hosts"), F.sum("n").alias("flagged_readings"),
        F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.col("host")))).alias("hosts"))
    drivers = counts.where((F.col("n") > 0) & F.col("top_driver").isNotNull()).groupBy("hour_start", "top_driver").agg(F.sum("n").alias("n"))
    drivers = drivers.groupBy("hour_start").agg(F.min(F.struct((-F.col("n")).alias("n"), "top_driver"))["top_driver"].alias("top_driver"))
    return hosts.where(F.col("flagged_hosts") >= 2).join(drivers, "hour_start", "left")


def model_drift(cleaned: DataFrame, scored: DataFrame, scaler: DataFrame, params: DataFrame) -> DataFrame:
    """Per model feature, the mean and deviation stored with the model and those of ``cleaned`` readings now, and on every row the
    share of ``scored`` readings that the model flags next to the share it was made to flag. Without readings these are null."""
    now = scaler_fit(cleaned).select("position", F.col("mean").alias("current_mean"),
                                     F.when(F.col("mean").isNotNull(), F.col("scale")).alias("current_scale"))
    flagged = scored.agg(F.try_divide(100.0 * F.count_if(F.col("is_anomaly") == 1), F.count(F.lit(1))).alias("p")).select("p").scalar()
    stored = scaler.select("position", "feature", F.col("mean").alias("stored_mean"), F.col("scale").alias("stored_scale"))
    return stored.join(now, "position", "left").select(
        "position", "feature", "stored_mean", "stored_scale", "current_mean", "current_scale",
        ((F.col("current_mean") - F.col("stored_mean")) / F.col("stored_scale")).alias("mean_shift"),
        (F.col("current_scale") / F.col("stored_scale")).alias("scale_ratio"), flagged.alias("flagged_percent"),
        (100.0 * params.select("contamination").scalar()).alias("expected_percent"))
