"""Isolation forest: path lengths, fitted structure, flagging rate, planted outliers, partitioning."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.operators import forest as FO
from hostwatch.plans import training as TR


def test_hand_built_tree_scores():
    # One tree over psi = 4 rows: the root splits feature 0 at 0.5 into leaves of 1 and 3 rows.
    feature = np.array([[0, -1, -1]])
    threshold = np.array([[0.5, 0.0, 0.0]])
    leaf = np.array([[0.0, 1 + FO.average_path_length([1])[0], 1 + FO.average_path_length([3])[0]]])
    got = FO.raw_scores(np.array([[0.0], [1.0]]), feature, threshold, leaf, 1, 4)
    assert got == pytest.approx([0.687744, 0.437660], abs=1e-6)


def test_missing_threshold_goes_right():
    feature = np.array([[0, -1, -1]])
    threshold = np.array([[np.nan, 0.0, 0.0]])
    leaf = np.array([[0.0, 1.0, 5.0]])
    got = FO.raw_scores(np.array([[0.0]]), feature, threshold, leaf, 1, 4)
    assert got[0] == pytest.approx(2 ** (-5.0 / FO.average_path_length([4])[0]))


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        rows.append((i, "h1", rng.gauss(30, 5), rng.gauss(60, 5), rng.gauss(70, 2), abs(rng.gauss(1, 0.3)),
                     abs(rng.gauss(5, 1)), rng.uniform(1e4, 1e6)))
    # Planted extreme readings, made up for this test.
    for j in range(5):
        rows.append((10_000 + j, "h1", 99.0, 99.0, 99.0, 500.0, 900.0, 10.0))
    return spark.createDataFrame(rows, "id bigint, host string, " + ", ".join(f"{f} double" for f in S.FEATURES))


def test_fitted_forest_laws(spark, readings):
    scored, model = TR.fit_and_score(readings, n_estimators=20)
    nodes = {(r.tree, r.node): r for r in model.forest.nodes.collect()}
    psi = model.forest.sample_size
    assert psi == 256
    for (tree, node), r in nodes.items():
        assert r.depth <= math.ceil(math.log2(psi))
        if node == 0:
            assert r.size == psi
        if r.feature is None:
            assert r.threshold is None
        else:
            left, right = nodes[(tree, 2 * node + 1)], nodes[(tree, 2 * node + 2)]
            assert left.size + right.size == r.size and left.size > 0 and right.size > 0
            assert left.depth == r.depth + 1


def test_flags_about_contamination_and_planted_rank_first(spark, readings):
    scored, model = TR.fit_and_score(readings)
    rows = scored.select("id", "anomaly_score", "is_anomaly").collect()
    flagged = sum(r.is_anomaly for r in rows)
    assert 0 < flagged <= math.ceil(0.02 * len(rows)) + 1
    top = [r.id for r in sorted(rows, key=lambda r: -r.anomaly_score)[:5]]
    assert sorted(top) == [10_000 + j for j in range(5)]
    assert all(r.is_anomaly == (1 if r.anomaly_score > 0 else 0) for r in rows)


def test_scores_do_not_depend_on_partitioning(spark, readings):
    scored, model = TR.fit_and_score(readings, n_estimators=30)
    z_cols = TR.Z_COLUMNS
    base = scored.select("id", *z_cols)
    a = {r.id: r.raw for r in FO.with_raw_score(base.repartition(1), model.forest, z_cols, "raw").collect()}
    b = {r.id: r.raw for r in FO.with_raw_score(base.repartition(7, "id"), model.forest, z_cols, "raw").collect()}
    assert a == b


def test_refit_is_deterministic(spark, readings):
    _, m1 = TR.fit_and_score(readings, n_estimators=10)
    _, m2 = TR.fit_and_score(readings.repartition(5), n_estimators=10)
    # Sums over differently partitioned input round differently in the last bits, so the tree
    # structure must be identical and thresholds equal up to that rounding.
    order = ["tree", "node"]
    a = m1.forest.nodes.orderBy(*order).collect()
    b = m2.forest.nodes.orderBy(*order).collect()
    assert [r[:5] for r in a] == [r[:5] for r in b]

    def thresholds(rows):
        return [math.nan if r.threshold is None else r.threshold for r in rows]

    assert thresholds(a) == pytest.approx(thresholds(b), rel=1e-9, nan_ok=True)
    assert m1.forest.offset == pytest.approx(m2.forest.offset, rel=1e-12)


@pytest.mark.parametrize("pool", [1, 256, 5000, 19_999])
def test_hash_sample_equals_plain_top_k(spark, pool):
    df = spark.range(0, 20_000).select(F.xxhash64(F.lit(42), "id").alias("_h"), F.col("id").alias("_id"))
    got = [r._id for r in FO._smallest_hashes(df, pool, 20_000).collect()]
    want = [r._id for r in df.orderBy("_h", "_id").limit(pool).collect()]
    assert got == want
