"""Vector searches against brute force over all pairs."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostwatch.llm import hard_negatives, jobs, vantage_trees


def _vectors(spark, table):
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{table}/embeddings.parquet").collect()
    return {r["vec_id"]: (r["label"], np.array(r["embedding"], dtype=float)) for r in rows
            if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}


def _nearest(vectors: dict, queries: list, k: int) -> dict:
    out = {}
    for q in queries:
        distances = sorted((math.dist(vectors[q], v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank): (i, pytest.approx(d)) for rank, (d, i) in enumerate(distances, 1)}
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_factor_one_finds_every_neighbour(spark, table):
    vectors = {i: v for i, (_, v) in _vectors(spark, table).items() if v.any()}
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{table}/embeddings.parquet")
    found = vantage_trees.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), factor=1, shard_rows=150, block_queries=10).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == _nearest(vectors, [i for i in vectors if i % 20 == 0], 10)


def test_recall_of_relaxed_pruning(spark):
    vectors = {i: v for i, (_, v) in _vectors(spark, "sf0.1").items()}
    want = {(q, i) for (q, _), (i, _) in _nearest(vectors, [i for i in vectors if i % 100 == 0], 10).items()}
    got = {(r["query_id"], r["vec_id"]) for r in jobs.nearest_embeddings(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_odd_vectors(spark):
    # Made-up vectors: many copies, ties, other lengths, missing and useless ones, and columns that the search uses itself.
    rows = [(i, [1.0, 1.0], 0) for i in range(300)] + [(300, [4.0, 5.0], 0), (301, [1.0], 0), (302, None, 0), (303, [], 0), (None, [1.0, 1.0], 0),
            (304, [0.0, 0.0], 0), (305, [None, 1.0], 0), (306, [math.nan, 1.0], 0), (307, [math.inf, 1.0], 0), (300, [4.0, 5.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = vantage_trees.nearest_vectors(df, df.where("vec_id >= 299"), k=3, shard_rows=100).collect()
    assert {tuple(r) for r in found} == {(299, 1, 0, 0.0), (299, 2, 1, 0.0), (299, 3, 2, 0.0), (300, 1, 0, 5.0), (300, 2, 1, 5.0), (300, 3, 2, 5.0)}
    assert vantage_trees.nearest_vectors(df.limit(0), df).count() == 0


def _hard_negatives(rows: dict) -> set:
    """rows: label and whole-number vector of each id."""
    out = set()
    for a in (i for i in rows if i % 100 == 0):
        scores = sorted(((-int(rows[a][1] @ v), i) for i, (_, v) in rows.items() if i != a))
        for p, i in [(-s, i) for s, i in scores if rows[i][0] == rows[a][0]][:5]:
            fits = [(-s, n) for s, n in scores if rows[n][0] != rows[a][0] and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(a, i, rank, n, p, s) for rank, (s, n) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_hard_negatives(spark, table):
    rows = {i: ((label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * v).astype(int)) for i, (label, v) in _vectors(spark, table).items() if label is not None}
    got = jobs.embedding_hard_negatives(spark, f"{os.environ['TEST_DATA_DIR']}/{table}").collect()
    assert len(got) > 50 and {tuple(r) for r in got} == _hard_negatives(rows)


def test_hard_negatives_in_clusters(spark):
    # Made-up vectors in narrow clusters, so that most windows are passed over; some are zero, repeated or very large.
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 6))
    vectors = [(centres[i % 8] + rng.normal(size=6) / 50).tolist() for i in range(1000)]
    vectors[7], vectors[8], vectors[9] = [0.0] * 6, vectors[16], [1e5] * 6
    labels = rng.integers(0, 4, 1000).tolist()
    df = spark.createDataFrame([(i, labels[i], v, "x") for i, v in enumerate(vectors)], "vec_id long, label long, embedding array<double>, rank string")
    got = hard_negatives.mine_hard_negatives(df, "id % 100 = 0", shard_rows=300, block_queries=4)
    assert {tuple(r) for r in got.collect()} == _hard_negatives({i: (labels[i], np.floor(256 * np.array(v)).astype(int)) for i, v in enumerate(vectors)})
    odd = df.limit(3).unionAll(df.limit(1).withColumn("label", F.lit(None))).unionAll(df.limit(1).withColumn("embedding", F.array(F.lit(1e40))))
    assert hard_negatives.mine_hard_negatives(odd, "id % 100 = 0").count() <= 10
    assert hard_negatives.mine_hard_negatives(df.limit(0), "id % 100 = 0").count() == 0
