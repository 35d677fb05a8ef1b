"""The bucketed previous-row helper against a brute-force walk over every key's rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hostwatch.operators.ordered import range_bucket, with_previous

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 10_000),
              st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False))),
    min_size=1, max_size=40, unique_by=lambda r: r[1])


def brute_force(rows):
    out = {}
    for host in {r[0] for r in rows}:
        prev = None
        for _, rid, value in sorted((r for r in rows if r[0] == host), key=lambda r: r[1]):
            out[rid] = (None if prev is None else prev[1], prev is not None)
            prev = (rid, value)
    return out


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.sampled_from([1, 2, 5, 1000]))
def test_previous_values_match_brute_force(spark, rows, rows_per_bucket):
    df = spark.createDataFrame(rows, "host string, id bigint, v double")
    bucket = range_bucket(df, F.col("id"), rows_per_bucket)
    got = {r.id: (r.prev_v, r.prev_exists) for r in
           with_previous(df, ["host"], [F.col("id")], bucket, ["v"]).collect()}
    assert got == brute_force(rows)
