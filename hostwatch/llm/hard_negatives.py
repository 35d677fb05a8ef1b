"""Hard negatives for contrastive training: rows of another label that score nearly as high with an anchor as its positives do.

A score is the inner product of two integer vectors. Each row is stored with its norm and its angles to some reference directions.
In a shard, rows of like label and direction are put side by side in windows, of which the ranges of norms and angles are kept.
By the triangle inequality for angles, an anchor's own angles then bound its angle to all rows of a window from both sides, and
the cosines of these bounds, times the norms, bound the scores. Only windows whose bounds overlap the scores that are still wanted
are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.spread import stage
from hostwatch.llm.vector_cells import BLOCK_QUERIES, SHARD_ROWS, Leaders, best, matrix, search_cells, usable

#: Rows whose directions serve as references, drawn by a hash of their ids.
REFERENCES = 16
WINDOW_ROWS = 128
#: Anchors that are scored at once.
SLICE = 2048
#: Rounding errors of an angle, and of a bound as a share of it.
ANGLE_ERROR, SHARE_ERROR = 1e-6, 1e-9
#: Squared norms stay below this, so that doubles hold every score, and every sum on the way to it, without error.
MOST_SQUARED = 2.0 ** 52


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; 0 for vectors of length 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(directions, axis=1)
    cosines = np.divide(vectors @ directions.T, norms, out=np.ones_like(norms), where=norms > 0)
    return np.arccos(np.clip(cosines, -1, 1))


def with_angles(rows: DataFrame, references: int = REFERENCES) -> DataFrame:
    """Rows (id, label, vector of whole numbers) with their angles to the reference directions."""
    drawn = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(references).select("vector").collect()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            angles: list = [None] * len(table)
            lengths = table.column("vector").combine_chunks().value_lengths().to_numpy()
            for n in np.unique(lengths):
                some = np.flatnonzero(lengths == n)
                directions = [v for v in drawn if len(v) == n] or [[1] * n]
                for i, a in zip(some, angles_to(matrix(table.take(some), "vector"), np.array(directions, dtype=float)), strict=True):
                    angles[i] = a
            yield from table.append_column("angles", pa.array(angles, pa.list_(pa.float64()))).to_batches()

    return rows.mapInArrow(add, "id long, label long, vector array<double>, angles array<double>")


class Windows:
    """The rows of a shard in windows of like label and direction."""

    def __init__(self, rows: pa.Table, window_rows: int = WINDOW_ROWS):
        label, angles, vectors = rows.column("label").to_numpy(), matrix(rows, "angles"), matrix(rows, "vector")
        nearest = angles.argmin(axis=1)
        order = np.lexsort((angles.min(axis=1), nearest, label))
        self.ids, self.labels = rows.column("id").to_numpy()[order], label[order]
        self.vectors, angles = vectors[order], angles[order]
        norms = np.linalg.norm(self.vectors, axis=1)
        self.starts = np.arange(0, len(order), window_rows)
        self.ends = np.append(self.starts[1:], len(order))
        low, high = np.minimum.reduceat, np.maximum.reduceat
        self.angles = low(angles, self.starts) - ANGLE_ERROR, high(angles, self.starts) + ANGLE_ERROR
        self.norms = low(norms, self.starts), high(norms, self.starts)
        self.label_range = low(self.labels, self.starts), high(self.labels, self.starts)

    def bounds(self, w: int, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that anchors with these norms and angles can have with a row of window w."""
        least, most = self.angles[0][w], self.angles[1][w]
        narrow = np.maximum(np.maximum(angles - most, least - angles).max(axis=1), 0)
        wide = np.minimum(np.minimum(angles + most, 2 * math.pi - angles - least).min(axis=1), math.pi)
        short, long = self.norms[0][w], self.norms[1][w]
        up, down = np.cos(np.maximum(narrow - ANGLE_ERROR, 0)), np.cos(np.minimum(wide + ANGLE_ERROR, math.pi))
        up, down = norms * up * np.where(up > 0, long, short), norms * down * np.where(down > 0, short, long)
        margin = SHARE_ERROR * norms * long
        return np.floor(down - margin), np.ceil(up + margin)

    def scores(self, w: int, vectors: np.ndarray) -> np.ndarray:
        """Inner products with the rows of window w: whole numbers, kept as doubles."""
        return vectors @ self.vectors[self.starts[w]:self.ends[w]].T


def highest(windows: Windows, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(question, score, id): for each question, the k rows with the highest scores from low to high. low and high have a row for
    each anchor and a column for each of its questions. Rows are of the anchor's label or of another, and never the anchor itself."""
    ids, labels, vectors, angles = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), matrix(anchors, "vector"), matrix(anchors, "angles")
    norms, questions = np.linalg.norm(vectors, axis=1), low.shape[1]
    found = Leaders(low.size, k)
    for w, (start, end) in enumerate(zip(windows.starts, windows.ends, strict=True)):
        down, up = windows.bounds(w, norms, angles)
        first, last = (x[w] for x in windows.label_range)
        fits = (first <= labels) & (labels <= last) if same_label else (first != last) | (labels != first)
        wanted = np.maximum(low, -found.limits.reshape(low.shape))
        asked = np.flatnonzero(fits & ((up[:, None] >= wanted) & (down[:, None] <= high)).any(axis=1))
        for who in (asked[i:i + SLICE] for i in range(0, len(asked), SLICE)):
            scores = windows.scores(w, vectors[who])
            allowed = (labels[who, None] == windows.labels[None, start:end]) == same_label
            allowed &= ids[who, None] != windows.ids[None, start:end]
            for q in range(questions):
                good = allowed & (scores >= wanted[who, q, None]) & (scores <= high[who, q, None])
                a, r = np.nonzero(good)
                found.offer(who[a] * questions + q, -scores[a, r], windows.ids[start + r])
    who, costs, rows = found.found()
    return who, (-costs).astype(np.int64), rows


def whole_numbers(rows: DataFrame, id_column: str, label: str, vector: str, scale: float) -> DataFrame:
    """(id, label, vector), each component being floor(scale * x). Rows that take no part are left out."""
    floor = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    rows = rows.where(usable(F.col(vector)) & F.col(label).isNotNull() & F.col(id_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), floor.alias("vector")).where(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < MOST_SQUARED)


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        scale: float = 256.0, id_column: str = "vec_id", label: str = "label", vector: str = "embedding",
                        shard_rows: int = SHARD_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each anchor, its positives (the rows of its label with the highest scores), and for each of these the negatives (rows of
    other labels) with the highest scores between two percentages of the positive's: anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score.

    is_anchor is a condition in SQL on id and label. Ties go to the smaller id. Rows take no part if their id, label or vector is
    missing, if the vector is empty or not finite, or if its squared norm in whole numbers is 2^52 or more. Vectors of different
    lengths never meet. A repeated row counts each time; of anchors that repeat an id, one is asked. Other columns are ignored, and
    empty tables give no rows.
    """
    index = stage(with_angles(whole_numbers(rows, id_column, label, vector, scale)), "vector-angles")
    anchors = index.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "angles")).alias("a")).select("id", "a.*")

    def find_positives(some_rows: pa.Table, some_anchors: pa.Table) -> pa.Table:
        any_score = np.full((len(some_anchors), 1), np.inf)
        who, scores, ids = highest(Windows(some_rows), some_anchors, -any_score, any_score, True, positives)
        return pa.table({"anchor_id": some_anchors.column("id").to_numpy()[who], "positive_id": ids, "positive_score": scores})

    found = search_cells(index, anchors, "vector", find_positives, "anchor_id long, positive_id long, positive_score long", shard_rows, block_queries)
    found = best(found, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    asked = anchors.join(found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p")), "id")
    asked = stage(asked.select("id", "label", "vector", "angles", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores")), "anchors")

    def find_negatives(some_rows: pa.Table, some_anchors: pa.Table) -> pa.Table:
        # Anchors with few positives have a range without scores in place of each missing one.
        low, high = np.full((len(some_anchors), positives), np.inf), np.full((len(some_anchors), positives), -np.inf)
        paired = np.zeros((2, len(some_anchors), positives), dtype=np.int64)
        for i, (ids, scores) in enumerate(zip(some_anchors.column("positive_ids").to_pylist(), some_anchors.column("positive_scores").to_pylist(), strict=True)):
            paired[:, i, :len(ids)] = ids, scores
            low[i, :len(ids)] = [-(-percent[0] * s // 100) for s in scores]
            high[i, :len(ids)] = [percent[1] * s // 100 for s in scores]
        who, scores, ids = highest(Windows(some_rows), some_anchors, low, high, False, negatives)
        return pa.table({"anchor_id": some_anchors.column("id").to_numpy()[who // positives], "positive_id": paired[0].ravel()[who],
                         "positive_score": paired[1].ravel()[who], "negative_id": ids, "negative_score": scores})

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = search_cells(index, asked, "vector", find_negatives, schema, shard_rows, block_queries)
    return best(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
