"""Comparing the isolation forest with two simpler detectors: distance from the centre of all readings, and the largest z-score."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch.functions.quantiles import exact_quantile
from hostwatch.operators.scaling import zscore_column

#: The value that each detector gives a reading, and its flag.
DETECTORS = {"anomaly_score": "forest_flag", "distance": "distance_flag", "max_zscore": "zscore_flag"}


def mahalanobis_distance(z: DataFrame, features: Sequence[str]) -> Column:
    """The distance of each row of ``z`` from the means of all, measured by their covariance.

    Columns hold z-scores, whose covariances are the features' correlations; so the units of features don't matter. One aggregate
    computes these, and the distance is a plain expression. Constant features have no say. Of features that depend on each other
    linearly, the common part counts once.
    """
    columns = [zscore_column(f) for f in features]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    row = z.agg(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, row, strict=True):
        covariance[i, j] = covariance[j, i] = value or 0.0
    inverse = np.linalg.pinv(covariance, rcond=1e-12, hermitian=True)
    terms = [F.lit(float(inverse[i, j] * (1 if i == j else 2))) * F.col(columns[i]) * F.col(columns[j]) for i, j in pairs]
    return F.sqrt(F.greatest(sum(terms, F.lit(0.0)), F.lit(0.0)))


def flag_highest(rows: DataFrame, share: float = 0.02) -> DataFrame:
    """Flag for each detector the rows whose value lies above (by more than 1e-9) its own (1 - share) quantile over all rows."""
    cuts = {value: exact_quantile(rows, value, 1 - share) for value in DETECTORS}
    above = lambda value: F.coalesce(F.col(value) > F.lit(cuts[value]).cast("double") + 1e-9, F.lit(False)).cast("int")
    return rows.withColumns({flag: above(value) for value, flag in DETECTORS.items()})


def detector_agreement(flagged: DataFrame) -> DataFrame:
    """For each pair of detectors, the number of readings that both flag."""
    pairs = list(combinations(DETECTORS.values(), 2))
    counts = flagged.agg(*[F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}, {b}") for a, b in pairs])
    return counts.unpivot([], counts.columns, "detectors", "readings").select(
        F.split("detectors", ", ")[0].alias("first"), F.split("detectors", ", ")[1].alias("second"), "readings")
