"""Turning scores and z-scores into labels, drivers and sentences.

Everything here is a built-in Spark expression (arrays of structs, ``array_sort``, ``filter``,
``transform``), so explanations stay inside the JVM instead of looping over rows in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.quantiles import approx_quantiles, exact_quantiles
from hostwatch.operators.scaling import zscore_column


def strength_label(score: Column | str) -> Column:
    """'strong' at or above 0.09, 'moderate' at or above 0.05, otherwise 'weak'."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= S.STRONG_CUT, "strong")
            .when(s >= S.MODERATE_CUT, "moderate")
            .otherwise("weak"))


def _label(feature: str) -> str:
    return S.DRIVER_LABELS.get(feature, feature)


def ranked_drivers(features: Sequence[str] = S.FEATURES) -> Column:
    """Features ranked by |z| descending, ties in feature order, as an array of
    struct(neg_abs, position, label, z); null z-scores are left out."""
    items = [
        F.struct(
            (-F.abs(F.col(zscore_column(f)))).alias("neg_abs"),
            F.lit(i).alias("position"),
            F.lit(_label(f)).alias("label"),
            F.col(zscore_column(f)).alias("z"),
        )
        for i, f in enumerate(features)
    ]
    kept = F.filter(F.array(*items), lambda s: s["z"].isNotNull())
    return F.array_sort(kept)


def _direction(z: Column) -> Column:
    return F.when(z > 0, F.lit("high")).otherwise(F.lit("low"))


def _strong_phrase(s: Column) -> Column:
    return F.concat(s["label"], F.lit(" unusually "), _direction(s["z"]))


def _weak_phrase(s: Column) -> Column:
    return F.concat(s["label"], F.lit(" slightly unusual ("), _direction(s["z"]), F.lit(")"))


def add_interpretation(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Add top_driver, driver_count and explanation from the z-score columns."""
    ranked = "_ranked_drivers"
    drivers = "_drivers"
    d = df.withColumn(ranked, ranked_drivers(features))
    d = d.withColumn(drivers, F.filter(F.col(ranked), lambda s: s["neg_abs"] <= -S.DRIVER_Z))
    top = F.get(F.col(ranked), 0)
    n = F.size(F.col(drivers))
    d = d.withColumns({
        "top_driver": F.when(n > 0, _strong_phrase(top)).otherwise(_weak_phrase(top)),
        "driver_count": F.when(n > 0, n).when(top.isNotNull(), F.lit(1)).cast("int"),
        "explanation": F.when(
            n > 0,
            F.array_join(F.transform(F.slice(F.col(drivers), 1, S.MAX_EXPLAINED_DRIVERS), _strong_phrase), "; "),
        ).otherwise(F.concat(_weak_phrase(top), F.lit(" compared to normal behaviour"))),
    })
    return d.drop(ranked, drivers)


def _feature_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: mean, sample deviation, min and max of each feature (nulls skipped)."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"_m{i}"), F.stddev_samp(f).alias(f"_s{i}"),
                 F.min(f).alias(f"_lo{i}"), F.max(f).alias(f"_hi{i}")]
    return df.agg(*aggs)


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar subquery.

    The row travels as one struct-valued subquery, so Spark computes the aggregate exactly once,
    even when its input itself holds subqueries, and uses the fields like literals: no join is
    needed to compare rows with table-wide statistics.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return {c: packed.getField(c) for c in one_row.columns}


STATS = "_table_stats"


def with_table_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Attach the mean, sample deviation, min and max of each feature to every row as one struct
    column ``_table_stats``. It is a single scalar subquery, computed once however many
    expressions read its fields."""
    stats = _feature_stats(df, features)
    return df.withColumn(STATS, stats.select(F.struct(*stats.columns)).scalar())


def sample_z(i: int, f: str) -> Column:
    """z against the attached table statistics; null when the feature is constant or undefined."""
    st = F.col(STATS)
    usable = (st[f"_s{i}"].isNotNull() & (st[f"_s{i}"] != 0.0) & (st[f"_lo{i}"] != st[f"_hi{i}"]))
    return F.when(usable, (F.col(f) - st[f"_m{i}"]) / st[f"_s{i}"])


def dominant_driver(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """Per row, the feature column with the largest |z| against the table's mean and sample
    deviation; constant or missing features are skipped, the earlier feature wins a tie."""
    present = [f for f in features if f in df.columns]
    d = with_table_stats(df, present)
    # Plain columns first: subqueries may not appear inside the array functions below.
    z = {f"_dz{i}": sample_z(i, f) for i, f in enumerate(present)}
    items = [F.struct((-F.abs(F.col(f"_dz{i}"))).alias("neg_abs"), F.lit(i).alias("position"),
                      F.lit(f).alias("feature")) for i, f in enumerate(present)]
    ranked = F.array_sort(F.filter(F.array(*items), lambda s: s["neg_abs"].isNotNull()))
    return d.withColumns(z).withColumn("dominant_driver", F.get(ranked, 0)["feature"]).drop(*z, STATS)


def severity_from_cuts(score: Column, p70, p90) -> Column:
    p70 = p70 if isinstance(p70, Column) else F.lit(p70).cast("double")
    p90 = p90 if isinstance(p90, Column) else F.lit(p90).cast("double")
    return (F.when(score.isNull(), F.lit("Unknown"))
            .when(score >= p90, F.lit("Severe"))
            .when(score >= p70, F.lit("Moderate"))
            .otherwise(F.lit("Mild")))


def quantile_severity(df: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Severe / Moderate / Mild by the exact 90th and 70th percentiles of all non-null scores."""
    p90, p70 = exact_quantiles(df, score, [S.SEVERE_QUANTILE, S.MODERATE_QUANTILE])
    return df.withColumn("severity", severity_from_cuts(F.col(score), p70, p90))


def approx_severity(df: DataFrame, score: str = "anomaly_score", rank_error: float = 0.001) -> DataFrame:
    """As :func:`quantile_severity` with cuts within ``rank_error`` in rank; the cuts are columns."""
    p90, p70 = approx_quantiles(df, score, [S.SEVERE_QUANTILE, S.MODERATE_QUANTILE], rank_error)
    return df.withColumns({
        "p70": F.lit(p70).cast("double"),
        "p90": F.lit(p90).cast("double"),
    }).withColumn("severity", severity_from_cuts(F.col(score), F.col("p70"), F.col("p90")))
