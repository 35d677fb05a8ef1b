"""Earlier incidents like this one: for each flagged reading, the nearest flagged ones from well before it.

What counts as earlier differs from reading to reading, so time is cut into short slots, and slots are put together in pairs, pairs of
pairs, and so on. Any stretch of time since the start is a few of these blocks, and everything in them is early enough for the reading
that asks. Within a block, readings are hashed by a few random partitions of the space of z-scores: each asks only those in its own
cells, which hold about a thousand readings however large the block is. Small blocks are one cell and are searched whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import MICROS_PER_MINUTE, epoch_micros
from hostwatch.session import staged

#: Readings of a cell, partitions of the space, and readings from which these are made.
CELL_ROWS, PARTITIONS, SAMPLE_ROWS = 1024, 4, 200_000
#: Slots in the time that must lie between a reading and its matches.
SLOTS_PER_GAP = 128


class SpacePartition:
    """A random partition of the space into halves, quarters and so on: each level cuts every cell at the median of a sample along a
    random direction."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(depth, sample.shape[1]))
        self.cuts, cell = [], np.zeros(len(sample), dtype=np.int64)
        for level, along in enumerate(self.directions @ sample.T):
            cuts = np.zeros(1 << level)
            for c in np.unique(cell):
                cuts[c] = np.median(along[cell == c])
            self.cuts.append(cuts)
            cell = cell * 2 + (along > cuts[cell])

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's cell at the deepest level; half of it is the cell a level above."""
        cell = np.zeros(len(points), dtype=np.int64)
        for cuts, along in zip(self.cuts, self.directions @ points.T, strict=True):
            cell = cell * 2 + (along > cuts[cell])
        return cell


def _nearest(rows: pa.Table, asking: pa.Table, k: int, gap: int) -> pa.Table:
    """The k rows nearest to each that asks, among those early enough; ties to the smaller id."""
    points = lambda t: np.column_stack([t.column(f"z{i}").to_numpy() for i in range(len(S.FEATURES))])
    z, at, ids = points(rows), rows.column("at").to_numpy(), rows.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    z, at, ids = z[order], at[order], ids[order]
    out: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(asking), 256):
        part = asking.slice(start, 256)
        distances = np.sqrt(np.square(points(part)[:, None] - z[None]).sum(axis=2))
        distances[at[None] > part.column("at").to_numpy()[:, None] - gap] = np.inf
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(distances, nearest, axis=1)
        who, rank = np.nonzero(np.isfinite(found))
        out.append((part.column("id").to_numpy()[who], ids[nearest[who, rank]], found[who, rank]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(["id", "match_id", "distance"], columns, strict=True)))


def similar_incidents(results: DataFrame, k: int = 5, gap_hours: float = 24.0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each flagged reading, the ``k`` flagged readings of any host at least ``gap_hours`` earlier with the nearest z-scores.

    Returns id, host, timestamp, match_rank, match_id, match_host, match_timestamp, match_explanation and the exact distance. Over nine
    tenths of the true matches are found; others may stand in for the rest. Readings without a valid time or with a z-score that
    is missing or not finite take no part.
    """
    spark, names = results.sparkSession, [f"z{i}" for i in range(len(S.FEATURES))]
    z = {name: F.col(S.ZSCORE_COLUMNS[f]) for name, f in zip(names, S.FEATURES, strict=True)}
    finite = F.forall(F.array(*z.values()), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    flagged = results.where((F.col("is_anomaly") == 1) & F.col("timestamp").isNotNull() & finite).select(
        "id", "host", "timestamp", "explanation", epoch_micros("timestamp").alias("at"), *[c.alias(n) for n, c in z.items()])
    flagged = staged(flagged, "flagged_readings")
    span = flagged.agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).first()
    matches = "id bigint, match_id bigint, distance double"
    found = spark.createDataFrame([], matches)
    if span["n"]:
        found = _search(flagged, span, names, k, round(gap_hours * 60 * MICROS_PER_MINUTE), cell_rows, matches)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "match_id"))
    # Partitions often find the same match.
    found = found.distinct().withColumn("match_rank", rank).where(F.col("match_rank") <= k)
    details = flagged.select(*[F.col(c).alias(f"match_{c}") for c in ("id", "host", "timestamp", "explanation")])
    return found.join(flagged.select("id", "host", "timestamp"), "id").join(details, "match_id").select(
        "id", "host", "timestamp", "match_rank", "match_id", "match_host", "match_timestamp", "match_explanation", "distance")


def _search(flagged: DataFrame, span, names: list[str], k: int, gap: int, cell_rows: int, schema: str) -> DataFrame:
    """Candidates (id, match_id, distance) from all blocks and cells."""
    sample = flagged.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select(*names).toPandas().to_numpy()
    deepest = max(0, math.ceil(math.log2(min(span["n"] / cell_rows, len(sample) / 8))))
    spread = flagged.sparkSession.sparkContext.broadcast([SpacePartition(sample, deepest, seed) for seed in range(PARTITIONS)])

    @F.pandas_udf("array<bigint>")
    def cells(*z: pd.Series) -> pd.Series:
        points = np.column_stack([x.to_numpy() for x in z])
        return pd.Series(list(np.column_stack([p.cells(points) for p in spread.value])))

    slot = gap // SLOTS_PER_GAP
    top = ((span["last"] - span["first"]) // slot).bit_length()
    rows = staged(flagged.select("id", "at", *names, cells(*names).alias("cells"), F.floor((F.col("at") - span["first"]) / slot).alias("slot"),
                                 F.floor((F.col("at") - gap - span["first"]) / slot).alias("early")), "flagged_cells")
    held = rows.withColumn("b", F.explode(F.expr(f"transform(sequence(0, {top}), l -> struct(l AS level, shiftright(slot, l) AS number))")))
    # Of equal readings in a block, only the first k can be among the nearest.
    copies = F.row_number().over(Window.partitionBy("b", *names).orderBy("id"))
    held = held.withColumn("copy", copies).where(F.col("copy") <= k).select("id", "at", *names, "cells", "b.*")
    # The slots before "early" are the blocks of its binary digits; that slot itself is early enough in part.
    digits = (f"filter(transform(sequence(0, {top}), l -> struct(l AS level, shiftright(early, l) - 1 AS number)), b -> b.number % 2 = 0)")
    asking = rows.where("early >= 0").withColumn("b", F.explode(F.concat(F.expr(digits), F.expr("array(struct(0 AS level, early AS number))"))))
    asking = asking.select("id", "at", *names, "cells", "b.*")

    sizes = held.groupBy("level", "number").agg(F.count(F.lit(1)).alias("n"))
    depth = F.least(F.greatest(F.ceil(F.log2(F.col("n") / cell_rows)), F.lit(0)), F.lit(deepest)).cast("int")
    sizes = staged(sizes.select("level", "number", depth.alias("depth")), "block_depths")
    # A block that is one cell needs one partition only.
    each = F.explode(F.expr(f"transform(sequence(0, IF(depth = 0, 0, {PARTITIONS - 1})), p -> struct(p AS part, shiftright(cells[p], {deepest} - depth) AS cell))"))
    # Both sides come from one table; renamed columns tell them apart.
    place = lambda df: df.join(sizes, ["level", "number"]).withColumn("c", each).select(
        *[F.col(c).alias(c) for c in ("id", "at", *names, "level", "number")], "c.*")
    key = ["level", "number", "part", "cell"]
    empty = pa.table({"id": pa.array([], pa.int64()), "match_id": pa.array([], pa.int64()), "distance": pa.array([], pa.float64())})

    def nearest(some_rows: pa.Table, some_asking: pa.Table) -> pa.Table:
        return _nearest(some_rows, some_asking, k, gap) if some_rows.num_rows and some_asking.num_rows else empty

    return place(held).groupBy(*key).cogroup(place(asking).groupBy(*key)).applyInArrow(nearest, schema)
