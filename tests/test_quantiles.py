"""Distributed quantile selection against a direct computation, including the refinement rounds."""

from __future__ import annotations

import random

import pytest

from hostwatch.functions.quantiles import approx_quantiles, exact_quantiles, interpolated_quantile, order_statistics


@pytest.fixture(scope="module")
def values():
    rng = random.Random(7)
    # Heavy ties, a long tail and negative values, so brackets both shrink and collapse.
    vals = [rng.choice([0.0, 0.0, 0.0, 1.5]) for _ in range(3000)]
    vals += [rng.lognormvariate(0, 3) for _ in range(3000)] + [-rng.random() for _ in range(500)]
    return vals


@pytest.mark.parametrize("final_rows", [1, 10, 50_000])
def test_exact_quantiles_match_direct(spark, values, final_rows):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    qs = [0.0, 0.3, 0.7, 0.9, 0.98, 0.995, 1.0]
    got = exact_quantiles(df, "x", qs, final_rows=final_rows)
    ordered = sorted(values)
    assert got == [interpolated_quantile(ordered, q) for q in qs]


@pytest.mark.parametrize("final_rows", [0, 100])
def test_infinite_and_far_out_values(spark, final_rows):
    inf = float("inf")
    vals = [-inf, inf, inf, 1e300, -1e300, 5e-324] + [0.5] * 2000 + [i / 1000 for i in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ordered = sorted(vals)
    ranks = [0, 1, 2, 3, 600, 1500, 2500, 4002, 4003, 4004, 4005]
    assert order_statistics(df, "x", ranks, final_rows) == {r: ordered[r] for r in ranks}
    assert exact_quantiles(df, "x", [0.5, 0.9, 1.0], final_rows) == [interpolated_quantile(ordered, q) for q in (0.5, 0.9, 1.0)]


def test_rank_at_the_border_of_two_values(spark):
    df = spark.range(4000).selectExpr("CAST(id % 2 AS DOUBLE) AS x")
    assert order_statistics(df, "x", [1999, 2000], 1) == {1999: 0.0, 2000: 1.0}


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]) == [None]


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.gauss(0, 1) for _ in range(40_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ordered = sorted(vals)
    for q, got in zip([0.7, 0.9, 0.995], approx_quantiles(df, "x", [0.7, 0.9, 0.995], 0.001)):
        assert interpolated_quantile(ordered, q - 0.001) <= got <= interpolated_quantile(ordered, q + 0.001)
