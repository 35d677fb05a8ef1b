"""Many queries against all rows of a vector table, in cells: a shard of the rows meets a block of the queries in one task.

Both sides of a cell have a bounded number of rows, however large the table is or however alike its vectors are. A task returns
the best few rows for each of its queries, and the best of all shards are chosen by a window that Spark limits before its shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries of a cell.
SHARD_ROWS = 8192
BLOCK_QUERIES = 16384


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def search_cells(rows: DataFrame, queries: DataFrame, vector: str, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                 shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """search(rows, queries) for each cell, all results together. Only vectors of the same length meet.

    Rows must come from a stored table, and queries need an id of their own: a task that is repeated after the loss of an executor
    then deals them as before.
    """
    # Numbered as they are scanned, rows are dealt evenly, even if most repeat an id or a vector.
    shards, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, shard_rows), (queries, block_queries)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    key = ["_length", "_shard", "_block"]
    left = rows.withColumn("_length", F.size(vector)).withColumn("_shard", F.monotonically_increasing_id() % shards).withColumn("_block", every(blocks))
    right = queries.withColumn("_length", F.size(vector)).withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("_shard", every(shards))
    empty = pa.table({name: pa.array([], {"long": pa.int64(), "double": pa.float64()}[kind]) for name, kind in (x.split() for x in schema.split(","))})

    def run(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        return search(some_rows, some_queries) if some_rows.num_rows and some_queries.num_rows else empty

    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, schema)


def best(found: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of each key, with their rank from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    values = table.column(column).combine_chunks()
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


class Leaders:
    """For each of some askers, the k candidates with the smallest (cost, id) so far."""

    def __init__(self, askers: int, k: int):
        self.k = k
        self.costs = np.full((askers, k), np.inf)
        self.ids = np.full((askers, k), np.iinfo(np.int64).max)

    @property
    def limits(self) -> np.ndarray:
        """The cost that a candidate may have at most to be of use, by asker."""
        return self.costs[:, -1]

    def offer(self, askers: np.ndarray, costs: np.ndarray, ids: np.ndarray) -> None:
        """Candidates, each with the asker that it is for."""
        if not len(askers):
            return
        asked = np.unique(askers)
        who = np.concatenate([np.repeat(asked, self.k), askers])
        costs = np.concatenate([self.costs[asked].ravel(), costs])
        ids = np.concatenate([self.ids[asked].ravel(), ids])
        order = np.lexsort((ids, costs, who))
        who, costs, ids = who[order], costs[order], ids[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        keep = rank < self.k
        self.costs[who[keep], rank[keep]] = costs[keep]
        self.ids[who[keep], rank[keep]] = ids[keep]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(asker, cost, id) of all candidates that are left."""
        who, rank = np.nonzero(np.isfinite(self.costs))
        return who, self.costs[who, rank], self.ids[who, rank]
