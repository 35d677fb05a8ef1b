"""Nearest vectors by Euclidean distance, searched in vantage-point trees.

Each shard of the rows has a tree. A node holds a vantage point and splits its rows by their distance to it into a near and a far
half, each with the range of those distances. The triangle inequality then says how near to a query a half's rows can be at
most. A half is passed over if that gap, times a factor, is larger than the query's k-th smallest distance so far: with factor 1 no
neighbour is missed, and with a larger one fewer rows are looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.spread import stage
from hostwatch.llm.vector_cells import BLOCK_QUERIES, SHARD_ROWS, Leaders, best, matrix, search_cells, usable

LEAF_ROWS = 128
#: How much gaps are stretched. Vectors that are spread evenly in 64 dimensions still give over nine tenths of the true neighbours.
FACTOR = 4.0
#: Queries that a leaf compares at once.
SLICE = 1024


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(rows - point).sum(axis=-1))


class VantageTree:
    """A tree over the rows of a matrix with their ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.vectors, self.ids, self.leaf_rows = vectors.copy(), ids.copy(), leaf_rows
        self.root = self._grow(0, len(ids))
        self.squares = np.square(self.vectors).sum(axis=1)

    def _grow(self, start: int, end: int) -> tuple:
        """A leaf (start, end), or (vantage point, halves); a half is (node, smallest distance, largest distance)."""
        if end - start <= self.leaf_rows:
            return start, end
        rows = self.vectors[start:end]
        point = rows[_distances(rows, rows[0]).argmax()].copy()
        distances = _distances(rows, point)
        order = np.argsort(distances, kind="stable")
        self.vectors[start:end], self.ids[start:end] = rows[order], self.ids[start:end][order]
        distances, half = distances[order], (end - start) // 2
        return point, [(self._grow(start + a, start + b), distances[a], distances[b - 1]) for a, b in ((0, half), (half, end - start))]

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = FACTOR) -> Leaders:
        """The k nearest rows of each query, without those that have its own id."""
        found = Leaders(len(queries), k)
        norms = np.square(queries).sum(axis=1)

        def compare(start: int, end: int, asked: np.ndarray) -> None:
            for who in (asked[i:i + SLICE] for i in range(0, len(asked), SLICE)):
                # Squares from a matrix product choose the candidates, with a margin for rounding; their distances are then exact.
                scale = norms[who, None] + self.squares[None, start:end]
                near = scale - 2 * queries[who] @ self.vectors[start:end].T
                near[own[who, None] == self.ids[None, start:end]] = np.inf
                limit = np.square(found.limits[who])
                if end - start > k:
                    limit = np.minimum(limit, np.partition(near, k - 1, axis=1)[:, k - 1])
                q, r = np.nonzero((near <= limit[:, None] + 1e-12 * scale) & np.isfinite(near))
                for i in range(0, len(q), 1 << 16):
                    a, b = who[q[i:i + (1 << 16)]], start + r[i:i + (1 << 16)]
                    found.offer(a, _distances(queries[a], self.vectors[b]), self.ids[b])

        def gaps(asked: np.ndarray, node: tuple) -> list[np.ndarray]:
            distances = _distances(queries[asked], node[0])
            return [np.maximum(np.maximum(low - distances, distances - high), 0) for _, low, high in node[1]]

        homes: dict[tuple, np.ndarray] = {}

        def settle(node: tuple, asked: np.ndarray) -> None:
            """Compare each query with the leaf that it belongs to, for a first limit."""
            if isinstance(node[1], int | np.integer):
                homes[node] = asked
                compare(*node, asked)
                return
            near, far = gaps(asked, node)
            for (half, _, _), chosen in zip(node[1], (near <= far, near > far), strict=True):
                if chosen.any():
                    settle(half, asked[chosen])

        def sweep(node: tuple, asked: np.ndarray) -> None:
            """Compare queries with all other leaves that may hold a nearer row."""
            if isinstance(node[1], int | np.integer):
                compare(*node, np.setdiff1d(asked, homes.get(node, [])))
                return
            for (half, _, _), gap in zip(node[1], gaps(asked, node), strict=True):
                # A margin for rounding keeps rows at exactly the limit.
                chosen = factor * gap <= found.limits[asked] * (1 + 1e-9) + 1e-12
                if chosen.any():
                    sweep(half, asked[chosen])

        everyone = np.arange(len(queries))
        settle(self.root, everyone)
        sweep(self.root, everyone)
        return found


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR, id_column: str = "vec_id",
                    vector: str = "embedding", shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The k rows nearest to each query, without those of its own id: query_id, rank from 1, vec_id, score (the distance).

    Ties go to the smaller id. Rows and queries without an id or with a vector that is missing, empty, zero or not finite take no
    part; neither do vectors of another length than the query's. A repeated row is found each time. Of queries that repeat an id, the
    one with the smallest vector is asked. Other columns are ignored, and empty tables give no rows.
    """
    taking_part = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    def search(some_rows: pa.Table, some_queries: pa.Table) -> pa.Table:
        own = some_queries.column("id").to_numpy()
        tree = VantageTree(matrix(some_rows, "vector"), some_rows.column("id").to_numpy())
        who, distances, ids = tree.nearest(matrix(some_queries, "vector"), own, k, factor).found()
        return pa.table({"query_id": own[who], "vec_id": ids, "score": distances})

    asked = taking_part(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_cells(stage(taking_part(rows), "vectors"), asked, "vector", search, "query_id long, vec_id long, score double", shard_rows, block_queries)
    return best(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")
