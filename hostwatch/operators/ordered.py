"""Previous-row values along an ordered series, without one task per series.

A plain ``lag`` over ``Window.partitionBy(host).orderBy(id)`` puts each host's whole history in one
task, and with no key the whole table. Here the order is cut into ranges (*buckets*): ``lag``
runs inside each (key, bucket) partition, and the first row of a bucket takes its previous values
from the last row of the key's previous non-empty bucket, found in a small table with one row per
(key, bucket). A key that holds a third of the table is therefore spread over many tasks.

Bucket widths come from one cheap aggregate (count and span of the middle 98% of the order value), sized so a
bucket holds about ``rows_per_bucket`` rows of the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.session import staged

DEFAULT_ROWS_PER_BUCKET = 4_000_000

_BUCKET = "_order_bucket"
_LAST = "_bucket_last"
_CARRY = "_bucket_carry"
_HAS_PREV = "_has_prev_in_bucket"


def range_bucket(df: DataFrame, value: Column, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """A bucket number that never decreases as ``value`` grows (nulls give null)."""
    st = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"),
                F.percentile_approx(value, [0.01, 0.99], 1000).alias("middle")).first()
    n, lo, hi = st["n"], st["lo"], st["hi"]
    if not n or lo is None or hi == lo:
        return F.when(value.isNotNull(), F.lit(0))
    buckets = max(1, math.ceil(n / max(1, rows_per_bucket)))
    # The width follows where most values lie, so that a few far-out ones get buckets of their own
    # instead of pushing all others into one.
    first, last = (float(v) for v in st["middle"])
    width = ((last - first) / 0.98 if last > first else float(hi) - float(lo)) / buckets
    return F.floor((value - F.lit(lo)) / F.lit(width)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                  carry: Sequence[str], prefix: str = "prev_", stage_ends: bool = False) -> DataFrame:
    """Add ``<prefix><c>`` for every column in ``carry``: its value on the previous row of the same
    ``keys`` in ``order``, or null on a key's first row. Also adds ``<prefix>exists``.

    ``order`` holds plain ascending columns (or their names) forming a total order (end it with a
    unique column), and ``bucket`` must be non-decreasing along it within a key. With ``stage_ends`` the last rows of
    buckets are written first; then Spark knows how few they are and doesn't shuffle all rows again to join them.
    """
    keys = list(keys)
    carry = list(carry)
    leading = order[0] if isinstance(order[0], str) else None
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    d = df.withColumn(_BUCKET, bucket)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    d = d.withColumns({
        _HAS_PREV: F.lag(F.lit(True)).over(w),
        **{f"{prefix}{c}": F.lag(F.col(c)).over(w) for c in carry},
    })
    # The last row of each (key, bucket), by an aggregate over the input: Spark pre-aggregates it
    # before its shuffle, so only about one row per (key, bucket) and input partition moves. With a
    # single order column each value is a plain max_by, and a carried leading order column is a
    # plain max; both hash-aggregate.
    renamed = {k: f"_bk{i}" for i, k in enumerate(keys)}
    if len(order) == 1:
        last_values = F.struct(*[F.max_by(F.col(c), order[0]).alias(c) for c in carry])
    elif leading is not None and all(c == leading for c in carry):
        last_values = F.struct(*[F.max(F.col(c)).alias(c) for c in carry])
    else:
        last_values = F.max_by(F.struct(*[F.col(c) for c in carry]),
                               F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]))
    last = (df.withColumn(_BUCKET, bucket)
            .groupBy(*[F.col(k).alias(renamed[k]) for k in keys], F.col(_BUCKET).alias("_bb"))
            .agg(last_values.alias(_LAST)))
    wb = Window.partitionBy(*renamed.values()).orderBy("_bb")
    boundary = last.select(*renamed.values(), "_bb", F.lag(_LAST).over(wb).alias(_CARRY))
    if stage_ends:
        boundary = staged(boundary, "bucket_ends")
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(_BUCKET).eqNullSafe(F.col("_bb"))]
    joined = d.join(boundary, cond, "left").drop(*renamed.values(), "_bb")
    has_prev = F.col(_HAS_PREV).isNotNull()
    out = joined.withColumns({
        **{f"{prefix}{c}": F.when(has_prev, F.col(f"{prefix}{c}")).otherwise(F.col(_CARRY).getField(c))
           for c in carry},
        f"{prefix}exists": has_prev | F.col(_CARRY).isNotNull(),
    })
    return out.drop(_BUCKET, _HAS_PREV, _CARRY)


#: How running values of two consecutive parts of a series are put together.
_COMBINE = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least,
            "last": lambda a, b: F.coalesce(b, a)}
_AGGREGATE = {"sum": F.sum, "max": F.max, "min": F.min}


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, values: dict[str, tuple[str, Column]],
                 own: bool = True) -> DataFrame:
    """Add running values along a series: for each name in ``values``, the ``sum``, ``max``, ``min`` or ``last`` non-null value of an
    expression over all rows of the same ``keys`` up to and including each row, or without ``own`` before each row.

    As in :func:`with_previous`, ``order`` names columns that form a total order, and ``bucket`` never decreases along it.
    Each bucket is run through by itself and starts from the result of those before it.
    """
    keys, names = list(keys), list(values)
    inputs = {f"_in_{n}": x for n, (_, x) in values.items()}
    d = df.withColumn(_BUCKET, bucket).withColumns(inputs)
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    place = F.struct(*order)
    local = {n: F.last(f"_in_{n}", ignorenulls=True).over(inside) if kind == "last" else _AGGREGATE[kind](f"_in_{n}").over(inside)
             for n, (kind, _) in values.items()}
    whole = d.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(_BUCKET).alias("_bb")).agg(*[
        F.max_by(f"_in_{n}", F.when(F.col(f"_in_{n}").isNotNull(), place)).alias(n) if kind == "last" else _AGGREGATE[kind](f"_in_{n}").alias(n)
        for n, (kind, _) in values.items()])
    before = Window.partitionBy(*[f"_k{i}" for i in range(len(keys))]).orderBy("_bb").rowsBetween(Window.unboundedPreceding, -1)
    carry = whole.select(*[f"_k{i}" for i in range(len(keys))], "_bb", *[
        (F.last(n, ignorenulls=True) if kind == "last" else _AGGREGATE[kind](n)).over(before).alias(f"_before_{n}") for n, (kind, _) in values.items()])
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col(_BUCKET).eqNullSafe(F.col("_bb"))]
    out = d.withColumns(local).join(carry, same, "left")
    return out.withColumns({n: _COMBINE[kind](F.col(f"_before_{n}"), F.col(n)) for n, (kind, _) in values.items()}).select(*df.columns, *names)
