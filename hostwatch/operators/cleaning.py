"""Cleaning the stored series for modelling.

Stages, in order: on-minute timestamps, no missing feature, valid ranges (or clipping), non-negative
network deltas, then optional outlier trimming whose cuts are computed on the survivors. Each stage
is also available alone. The stages are tracked as boolean columns on one frame so the funnel
report counts every stage in a single aggregate instead of one job per stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.quantiles import DEFAULT_FINAL_ROWS, approx_quantiles, exact_quantile
from hostwatch.session import scratch_path

CLEANING_REQUIRED: tuple[str, ...] = ("timestamp", *S.FEATURES)

PERCENT_COLUMNS = ("cpu_percent", "memory_percent", "disk_percent")
DELTA_COLUMNS = ("net_sent_delta_mb", "net_recv_delta_mb")


class MissingColumnsError(ValueError):
    """Raised when a stage's input lacks columns it needs."""

    def __init__(self, missing: Sequence[str], stage: str = "this stage"):
        self.missing = list(missing)
        super().__init__(f"Missing required columns for {stage}: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Iterable[str] = CLEANING_REQUIRED,
                    stage: str = "cleaning") -> DataFrame:
    """Fail naming every missing column; otherwise return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, stage)
    return df


def numeric_features(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """id and the present features as doubles, dropping rows with any null or NaN feature."""
    present = [f for f in features if f in df.columns]
    cols = {f: F.nanvl(F.col(f).try_cast("double"), F.lit(None).cast("double")) for f in present}
    out = df.select("id", *[cols[f].alias(f) for f in present])
    return out.na.drop(subset=present) if present else out


# --- stage predicates on typed model-input rows (NaN already null) ---

def on_minute_predicate() -> Column:
    return F.col("timestamp").isNotNull() & (F.second("timestamp") == 0)


def complete_predicate(features: Sequence[str] = S.FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def valid_range_predicate() -> Column:
    cond = F.lit(True)
    for c in PERCENT_COLUMNS:
        cond = cond & F.coalesce(F.col(c).between(0.0, 100.0), F.lit(False))
    return cond


def nonnegative_predicate() -> Column:
    cond = F.lit(True)
    for c in DELTA_COLUMNS:
        cond = cond & F.coalesce(F.col(c) >= 0.0, F.lit(False))
    return cond


def clip_columns() -> dict[str, Column]:
    """Percentages into [0, 100] and deltas to >= 0; null stays null."""
    out = {}
    for c in PERCENT_COLUMNS:
        x = F.col(c)
        out[c] = F.when(x < 0.0, F.lit(0.0)).when(x > 100.0, F.lit(100.0)).otherwise(x)
    for c in DELTA_COLUMNS:
        x = F.col(c)
        out[c] = F.when(x < 0.0, F.lit(0.0)).otherwise(x)
    return out


def on_minute(df: DataFrame) -> DataFrame:
    """Rows whose timestamp parses and falls on second zero (the fraction is ignored)."""
    return df.where(on_minute_predicate())


def drop_missing(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Rows with every feature present."""
    return df.where(complete_predicate(features))


def valid_ranges(df: DataFrame) -> DataFrame:
    """Rows whose CPU, memory and disk percentages all lie within [0, 100]."""
    return df.where(valid_range_predicate())


def nonnegative_deltas(df: DataFrame) -> DataFrame:
    """Rows whose sent and received deltas are both >= 0."""
    return df.where(nonnegative_predicate())


def clip_ranges(df: DataFrame) -> DataFrame:
    """Clamp percentages and deltas instead of dropping rows."""
    return df.withColumns(clip_columns())


def outlier_cuts(df: DataFrame, quantile: float = S.OUTLIER_QUANTILE, approximate: bool = False,
                 rank_error: float = 0.001, final_rows: int = DEFAULT_FINAL_ROWS) -> tuple[float | None, float | None]:
    """The two trimming cuts: sent over all rows, then received over the rows the sent cut keeps.

    Only the two delta columns are needed. They are staged once in shared storage, so the quantile rounds
    rescan two doubles per row, not the source table.
    """
    path = scratch_path(df.sparkSession, "delta_pairs")
    (df.select(F.col("net_sent_delta_mb").alias("s"), F.col("net_recv_delta_mb").alias("r"))
     .where(F.col("s").isNotNull()).write.parquet(path))
    pairs = df.sparkSession.read.schema("s double, r double").parquet(path)

    def cut(rows: DataFrame, column: str) -> float | None:
        if approximate:
            return approx_quantiles(rows, column, [quantile], rank_error)[0]
        return exact_quantile(rows, column, quantile, final_rows=final_rows)

    sent = cut(pairs, "s")
    return sent, None if sent is None else cut(pairs.where(F.col("s") <= F.lit(sent)), "r")


def trim_predicate(cs, cr) -> Column:
    return ((F.col("net_sent_delta_mb") <= F.lit(cs).cast("double"))
            & (F.col("net_recv_delta_mb") <= F.lit(cr).cast("double")))


def trim_outliers(df: DataFrame, quantile: float = S.OUTLIER_QUANTILE) -> DataFrame:
    """Drop rows above the sent cut, then rows above the received cut of what remains."""
    cs, cr = outlier_cuts(df, quantile)
    return df.where(F.coalesce(trim_predicate(cs, cr), F.lit(False)))


STAGES = ("timestamp_filter", "na_removal", "range_handling", "network_filtering", "outlier_removal")


def staged(df: DataFrame, use_clipping: bool = False, remove_outliers: bool = True,
           quantile: float = S.OUTLIER_QUANTILE) -> DataFrame:
    """``df`` with one boolean ``_after_<stage>`` column per cleaning stage (clipping applied)."""
    require_columns(df, CLEANING_REQUIRED, "cleaning")
    d = df.withColumn("_after_timestamp_filter", on_minute_predicate())
    d = d.withColumn("_after_na_removal", F.col("_after_timestamp_filter") & complete_predicate())
    if use_clipping:
        d = d.withColumns(clip_columns())
        d = d.withColumn("_after_range_handling", F.col("_after_na_removal"))
    else:
        d = d.withColumn("_after_range_handling", F.col("_after_na_removal") & valid_range_predicate())
    d = d.withColumn("_after_network_filtering", F.col("_after_range_handling") & nonnegative_predicate())
    if remove_outliers:
        cs, cr = outlier_cuts(d.where("_after_network_filtering"), quantile)
        d = d.withColumn("_after_outlier_removal",
                         F.col("_after_network_filtering") & F.coalesce(trim_predicate(cs, cr), F.lit(False)))
    else:
        d = d.withColumn("_after_outlier_removal", F.col("_after_network_filtering"))
    return d


def _stage_columns() -> list[str]:
    return [f"_after_{s}" for s in STAGES]


def clean_metrics(df: DataFrame, use_clipping: bool = False, remove_outliers: bool = True,
                  quantile: float = S.OUTLIER_QUANTILE) -> DataFrame:
    """Readings fit for modelling; columns as the input's model columns."""
    d = staged(df, use_clipping, remove_outliers, quantile)
    return d.where("_after_outlier_removal").drop(*_stage_columns())


def cleaning_funnel(df: DataFrame, use_clipping: bool = False, remove_outliers: bool = True,
                    quantile: float = S.OUTLIER_QUANTILE) -> DataFrame:
    """Rows surviving and removed at each stage, as (step, value) rows."""
    d = staged(df, use_clipping, remove_outliers, quantile)
    counts = d.agg(F.count(F.lit(1)).alias("original_rows"),
                   *[F.count_if(F.col(f"_after_{s}")).alias(f"after_{s}") for s in STAGES])
    after = ["original_rows"] + [f"after_{s}" for s in STAGES]
    removed = {f"removed_at_{s}": F.col(after[i]) - F.col(after[i + 1]) for i, s in enumerate(STAGES)}
    counts = counts.withColumns({
        **removed,
        "total_rows_removed": F.col("original_rows") - F.col(after[-1]),
        "use_clipping": F.lit(int(use_clipping)).cast("long"),
        "remove_outliers": F.lit(int(remove_outliers)).cast("long"),
    })
    steps = after + list(removed) + ["total_rows_removed", "use_clipping", "remove_outliers"]
    return counts.select(*[F.col(c).cast("long").alias(c) for c in steps]).unpivot(
        [], steps, "step", "value")


def approx_outlier_cuts(df: DataFrame, quantile: float = S.OUTLIER_QUANTILE,
                        rank_error: float = 0.001) -> DataFrame:
    """Trimming cuts within ``rank_error`` in rank of the exact ones, and the rows they keep."""
    cs, cr = outlier_cuts(df, quantile, approximate=True, rank_error=rank_error)
    sent, recv = F.col("net_sent_delta_mb"), F.col("net_recv_delta_mb")
    kept_sent = F.coalesce(sent <= F.lit(cs).cast("double"), F.lit(False))
    kept_both = kept_sent & F.coalesce(recv <= F.lit(cr).cast("double"), F.lit(False))
    return df.agg(
        F.lit(cs).cast("double").alias("sent_cut"),
        F.count_if(kept_sent).alias("kept_after_sent"),
        F.lit(cr).cast("double").alias("recv_cut"),
        F.count_if(kept_both).alias("kept_rows"),
    )
