"""Exact and approximate quantiles that stay distributed at any table size.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which does not
survive a table of billions of rows. ``exact_quantiles`` instead closes in on the needed order
statistics: each round is one aggregate that counts the values in a bracket exactly and sketches
their distribution, and the next bracket lies between the two sketched values around the wanted rank.
A bracket shrinks to a few hundredths of a percent of its values a round, whatever the values are: the
sketch goes by rank, so infinite and far-out values cost nothing. Once a bracket holds a few thousand
values, these are read back and the rank is picked.

Interpolation follows the usual linear rule: the q quantile of n sorted values v0..v(n-1) is
``v(floor p) + (p - floor p) * (v(ceil p) - v(floor p))`` with ``p = (n - 1) * q``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values of a bracket's sketch, and the inverse of the sketch's rank error.
GRID, ACCURACY = 1000, 10_000
#: At most this many values of a bracket are read back.
DEFAULT_FINAL_ROWS = 10_000


@dataclass
class _Bracket:
    """Values from lo to hi that probably hold the 0-based rank wanted among all values; None is an open end."""

    rank: int
    lo: float | None = None
    hi: float | None = None

    def inside(self, x: Column) -> Column:
        """Whether a value lies strictly between the ends."""
        return (F.lit(True) if self.lo is None else x > F.lit(self.lo)) & (F.lit(True) if self.hi is None else x < F.lit(self.hi))


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _measure(values: DataFrame, brackets: list[_Bracket]) -> list[dict]:
    """For each bracket the values below it, at its ends and inside, and a grid of the latter by rank, from one pass."""
    x, shares = F.col("x"), [i / GRID for i in range(GRID + 1)]
    count = lambda end, test: F.lit(0).cast("long") if end is None else F.count_if(test(x, F.lit(end)))
    parts = []
    for b in brackets:
        inside = F.when(b.inside(x), x)
        parts.append(F.struct(
            count(b.lo, lambda v, end: v < end).alias("below"), count(b.lo, lambda v, end: v == end).alias("at_lo"),
            F.count(inside).alias("inside"), count(b.hi, lambda v, end: v == end).alias("at_hi"),
            F.percentile_approx(inside, shares, ACCURACY).alias("grid")))
    return [r.asDict() for r in values.agg(F.array(*parts).alias("r")).first()["r"]]


def order_statistics(df: DataFrame, column, ranks, final_rows: int = DEFAULT_FINAL_ROWS,
                     measured: dict | None = None) -> dict[int, float]:
    """Values at the given 0-based ranks among the non-null values of ``column``."""
    values = df.select(_as_col(column).alias("x")).where(F.col("x").isNotNull())
    measured = measured or _measure(values, [_Bracket(0)])[0]
    pending = [_Bracket(r) for r in sorted(set(ranks))]
    if pending and not 0 <= pending[0].rank <= pending[-1].rank < measured["inside"]:
        raise ValueError(f"ranks {pending[0].rank} to {pending[-1].rank} outside 0..{measured['inside'] - 1}")
    found, out = [measured] * len(pending), {}
    while pending:
        small, large = [], []
        for b, m in zip(pending, found, strict=True):
            at = b.rank - m["below"]
            if at < 0:
                large.append(_Bracket(b.rank, None, b.lo))
            elif at < m["at_lo"]:
                out[b.rank] = b.lo
            elif (at := at - m["at_lo"]) >= m["inside"] + m["at_hi"]:
                large.append(_Bracket(b.rank, b.hi, None))
            elif at >= m["inside"]:
                out[b.rank] = b.hi
            elif m["inside"] <= final_rows:
                small.append((b, at))
            else:
                # The rank lies between the grid values a little before and after its place, as far as the sketch errs.
                place, margin = (at + 0.5) / m["inside"] * GRID, 2 * GRID / ACCURACY
                large.append(_Bracket(b.rank, m["grid"][max(0, math.floor(place - margin))], m["grid"][min(GRID, math.ceil(place + margin))]))
        if small:
            _read_back(values, small, out)
        pending = large
        found = _measure(values, pending) if pending else []
    return out


def _read_back(values: DataFrame, brackets: list[tuple[_Bracket, int]], out: dict[int, float]) -> None:
    """Read the few values inside small brackets and pick those at the given places."""
    wanted = brackets[0][0].inside(F.col("x"))
    for b, _ in brackets[1:]:
        wanted = wanted | b.inside(F.col("x"))
    rows = np.sort(values.where(wanted).toPandas()["x"].to_numpy(dtype=float))
    for b, at in brackets:
        first = 0 if b.lo is None else np.searchsorted(rows, b.lo, "right")
        out[b.rank] = float(rows[first + at])


def _between(v0: float, v1: float, share: float) -> float:
    """Linear interpolation; between equal values, infinite ones too, there is only that value."""
    return v0 if share == 0 or v0 == v1 else v0 + share * (v1 - v0)


def exact_quantiles(df: DataFrame, column, probabilities, final_rows: int = DEFAULT_FINAL_ROWS) -> list[float | None]:
    """Interpolated quantiles of the non-null values; ``None`` for each when there are none."""
    values = df.select(_as_col(column).alias("x")).where(F.col("x").isNotNull())
    measured = _measure(values, [_Bracket(0)])[0]
    if measured["inside"] == 0:
        return [None for _ in probabilities]
    positions = [(measured["inside"] - 1) * q for q in probabilities]
    ranks = {k for p in positions for k in (math.floor(p), math.ceil(p))}
    found = order_statistics(values, "x", ranks, final_rows, measured)
    return [_between(found[math.floor(p)], found[math.ceil(p)], p - math.floor(p)) for p in positions]


def interpolated_quantile(sorted_values, q: float) -> float | None:
    """The interpolated q quantile of an already sorted, non-null sequence (None when empty)."""
    n = len(sorted_values)
    if n == 0:
        return None
    p = (n - 1) * q
    return _between(sorted_values[math.floor(p)], sorted_values[math.ceil(p)], p - math.floor(p))


def exact_quantile(df: DataFrame, column, q: float, **kw) -> float | None:
    return exact_quantiles(df, column, [q], **kw)[0]


def approx_quantiles(df: DataFrame, column, probabilities, rank_error: float = 0.001) -> list[float | None]:
    """Quantiles within ``rank_error`` of the exact ones, each between the exact
    (q - rank_error) and (q + rank_error) quantiles.

    The values at the two ranks next to each quantile come from ``percentile_approx``, with a sketch a hundred
    times finer than the allowed error, and are interpolated like exact ones.
    """
    values = df.select(_as_col(column).alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probabilities]
    positions = [(n - 1) * q for q in probabilities]
    ranks = [k for p in positions for k in (math.floor(p), math.ceil(p))]
    found = values.agg(F.percentile_approx("x", [(k + 0.5) / n for k in ranks], math.ceil(100.0 / rank_error))).first()[0]
    return [_between(a, b, p - math.floor(p)) for p, a, b in zip(positions, found[::2], found[1::2], strict=True)]
