"""Similar incidents against all pairs of flagged readings."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators.similar import similar_incidents
from hostwatch.sources import tables as TB


def _true_matches(flagged, k=5):
    z, at, ids = flagged[list(S.ZSCORE_COLUMNS.values())].to_numpy(), flagged["timestamp"].to_numpy(), flagged["id"].to_numpy()
    out = {}
    for i in range(len(ids)):
        early = np.flatnonzero(at <= at[i] - np.timedelta64(24, "h"))
        distances = np.sqrt(np.square(z[early] - z[i]).sum(axis=1))
        out[ids[i]] = {ids[early[j]]: distances[j] for j in np.lexsort((ids[early], distances))[:k]}
    return out


@pytest.mark.parametrize(("table", "share_flagged", "cell_rows"), [("odd", None, 1024), ("sf0.01", None, 1024), ("sf0.01", 1.0, 256)])
def test_most_true_matches_are_found(spark, table, share_flagged, cell_rows):
    results = TB.load_results(spark, os.path.join(os.environ["TEST_DATA_DIR"], table))
    if share_flagged:
        results = results.withColumn("is_anomaly", F.lit(1))
    flagged = results.where("is_anomaly = 1 AND timestamp IS NOT NULL").toPandas()
    want = _true_matches(flagged)
    got = similar_incidents(results, cell_rows=cell_rows).toPandas()
    pairs = set(zip(got["id"], got["match_id"]))
    true = {(i, m) for i, of in want.items() for m in of}
    assert len(pairs) == len(got) and len(pairs & true) >= 0.9 * len(true) > 0
    assert got["match_rank"].between(1, 5).all() and (got["timestamp"] - got["match_timestamp"] >= np.timedelta64(24, "h")).all()
    z = flagged.set_index("id")[list(S.ZSCORE_COLUMNS.values())]
    assert np.allclose(got["distance"], np.sqrt(np.square(z.loc[got["id"]].to_numpy() - z.loc[got["match_id"]].to_numpy()).sum(axis=1)))


def test_no_flagged_readings(spark):
    assert similar_incidents(spark.createDataFrame([], S.RESULTS_TYPED)).count() == 0


def test_many_equal_readings(spark):
    """Ties go to the smallest ids."""
    rows = spark.range(4000).select(
        "id", F.lit("a").alias("host"), F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2025-09-01").cast("timestamp_ntz")).alias("timestamp"),
        F.lit(1).alias("is_anomaly"), F.lit("x").alias("explanation"), *[F.lit(0.5).alias(c) for c in S.ZSCORE_COLUMNS.values()])
    got = similar_incidents(rows, cell_rows=64).where("id >= 2000").groupBy("match_id").count().collect()
    assert {r["match_id"]: r["count"] for r in got} == dict.fromkeys(range(5), 2000)
