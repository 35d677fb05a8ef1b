"""Feature matrix, standard scaler and z-scores.

The scaler uses the *population* standard deviation (divide by n), and a constant feature (min
equal to max) gets scale 1 so its z-score is 0. A fitted scaler is a six-row table
(position, feature, mean, scale); scoring inlines its values as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators.cleaning import MissingColumnsError


def zscore_column(feature: str) -> str:
    """z-score column name of a feature; unknown features get ``<name>_zscore``."""
    return S.ZSCORE_COLUMNS.get(feature, f"{feature}_zscore")


def feature_matrix(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """id and the chosen features as doubles in the given order; fails naming a missing feature."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise MissingColumnsError(missing, "the feature matrix")
    return df.select("id", *[F.col(f).cast("double").alias(f) for f in features])


def scaler_fit(df: DataFrame, features: Sequence[str] = S.FEATURES) -> DataFrame:
    """One row per feature: position, feature, mean and population standard deviation."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"),
                 F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"m{i}").alias("mean"),
                 F.when((F.col(f"lo{i}") == F.col(f"hi{i}")) | (F.col(f"s{i}") == 0.0), F.lit(1.0))
                 .otherwise(F.col(f"s{i}")).alias("scale"))
        for i, f in enumerate(features)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fit_scaler_values(df: DataFrame, features: Sequence[str] = S.FEATURES):
    """Fit the scaler and count the rows in one aggregate: ((feature, mean, scale) list, n)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"),
                 F.min(f).alias(f"lo{i}"), F.max(f).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    values = []
    for i, f in enumerate(features):
        constant = r[f"lo{i}"] == r[f"hi{i}"] or r[f"s{i}"] == 0.0
        values.append((f, r[f"m{i}"], 1.0 if constant else r[f"s{i}"]))
    return values, r["n"]


def scaler_values(scaler: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, mean, scale) in position order. A scaler has one row per feature, so this is small."""
    rows = scaler.orderBy("position").collect()
    return [(r["feature"], r["mean"], r["scale"]) for r in rows]


def standardize(df: DataFrame, scaler, features: Sequence[str] | None = None) -> DataFrame:
    """Add one z-score column per scaler feature: (x - mean) / scale.

    ``scaler`` is a scaler table or the list returned by :func:`scaler_values`.
    """
    values = scaler_values(scaler) if isinstance(scaler, DataFrame) else list(scaler)
    if features is not None:
        order = {f: i for i, f in enumerate(features)}
        values = sorted([v for v in values if v[0] in order], key=lambda v: order[v[0]])
    return df.withColumns({
        zscore_column(f): (F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in values
    })


def scaler_frame(spark: SparkSession, values) -> DataFrame:
    """A scaler table from (feature, mean, scale) tuples."""
    return spark.createDataFrame(
        [(i, f, float(m), float(s)) for i, (f, m, s) in enumerate(values)], S.SCALER)
