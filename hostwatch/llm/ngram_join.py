"""Similarity join of texts by the Jaccard similarity of their word n-grams, with count vectors in R-trees.

Shingles are hashed into groups, and a text is the point of its group counts. The sum of the smaller counts of two points
bounds how many shingles their texts share. R-trees over such points find pairs whose bound suffices, and the shingles
themselves decide.

Random texts lie so far from each other in every direction that one tree over all points would prune little of a large
corpus. So the points are first dealt out by exact coordinates. Texts that are similar enough differ in at most R
shingles. Over more than R groups they agree entirely in at least one, which is a key to meet under. Texts that meet,
directly or through others, form a family, and a family is joined with R-trees in blocks of bounded size. Texts with too many
shingles that no other text has can't link and don't meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.llm.components import connected_components
from hostwatch.llm.spread import look_up, only_near_matches, stage
from hostwatch.llm.words import NON_SPACE, Words, mix, text_slices

#: Coordinates of a point, and points under a node of an R-tree.
DIMENSIONS, FAN_OUT = 32, 16
#: Shingles of a block of a family; a longer text is a block of its own.
BLOCK_SHINGLES = 2_000_000
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=8)
def size_classes(percent: int) -> np.ndarray:
    """Smallest set size of each class; sets that can be similar enough lie in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts, dtype=np.int64)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each text); a text of fewer than n words is one shingle."""
    for first, data, offsets in text_slices(texts):
        words = Words(data, offsets, NON_SPACE)
        at, hashes = words.windows(n)
        cuts = np.searchsorted(at, words.offsets)
        sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
        for length in range(1, n):
            at, hashes = words.windows(length)
            for i in np.flatnonzero(words.counts[words.rows[at]] == length):
                sets[words.rows[at[i]]] = hashes[i:i + 1]
        yield first, sets


def meeting_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that any two sets of the given similarity have at least one in common, and other sets hardly ever.

    Sets of a size class and the next one meet over G groups, where G exceeds the shingles in which two such sets can differ
    by t + 1; so they agree in more than t groups. Small groups say little, and empty ones nothing. A set leaves out all
    groups up to some size, the largest for which these are no more than t. Where a pair agrees, its groups have one size,
    so together the two leave out no more than one of them does alone, and another group is left in which they agree.
    """
    starts, out = size_classes(percent), []
    own = int(np.searchsorted(starts, len(shingles), "right")) - 1
    sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
    np.cumsum(mix(shingles * _ODD), out=sums[1:])
    for place in (own, own + 1):
        largest = int(starts[place + 1]) - 1
        differ = 2 * largest * (100 - percent) // (100 + percent)
        spare = (differ + 7) // 8
        groups = differ + 1 + spare
        borders = (np.arange(1, groups, dtype=np.float64) * (2.0**64 / groups)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, borders), [len(shingles)]])
        keys = mix((sums[cuts[1:]] - sums[cuts[:-1]]) + np.arange(groups, dtype=np.uint64) * _ODD + mix(np.array([place], np.uint64)))
        sizes = np.diff(cuts)
        out.append(keys[sizes >= np.partition(sizes, spare)[spare]])
    return np.concatenate(out)


def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size and two sums of each text's set; sets with the same three are taken as equal."""
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text"), n):
            sums = np.array([(mix(s).sum(dtype=np.uint64), mix(s ^ _ODD).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["id", "n_shingles", "set_a", "set_b"])


def _sampled(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """One row per text and shingle, for a share of 2 (1 - percent / 100) of all shingles, chosen by hash."""
    border = np.uint64(min(1024, 1024 * 2 * (100 - percent) // 100 + 1))
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, sets in shingle_sets(batch.column("text"), n):
            sets = [s[(s & np.uint64(1023)) < border] for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids[first:first + len(sets)], [len(s) for s in sets])),
                pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])


def can_link(texts: DataFrame, sizes: DataFrame, n: int, percent: int) -> DataFrame:
    """Ids of sizes (id, n_shingles) but for texts that surely link with nothing.

    In similar sets, at most 100 - percent of 100 shingles are in no other text. Those are counted among a share of all
    shingles, so a count is never too high and no text that links is left out.
    """
    own = (texts.mapInArrow(lambda batches: _sampled(batches, n, percent), "id long, shingle long")
           .groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
           .groupBy("id").agg(F.count("*").alias("own")))
    return sizes.join(own, "id", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n_shingles") * (100 - percent)).select("id")


def _keys(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """One row per text and meeting key."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, sets in shingle_sets(batch.column("text"), n):
            keys = [meeting_keys(s, percent) if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids[first:first + len(sets)], [len(k) for k in keys])),
                pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])


class PointTree:
    """A packed R-tree over count vectors: points in order of size, and the largest coordinates of each node."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        borders = (np.arange(1, DIMENSIONS, dtype=np.float64) * (2.0**64 / DIMENSIONS)).astype(np.uint64)
        self.points = np.array([np.diff(np.concatenate([[0], np.searchsorted(s, borders), [len(s)]])) for s in sets], np.int32)
        self.nodes = np.maximum.reduceat(self.points, np.arange(0, len(sets), FAN_OUT))
        self.node_sizes = np.minimum.reduceat(self.sizes, np.arange(0, len(sets), FAN_OUT))

    def search(self, point: np.ndarray, size: int, percent: int, open_: np.ndarray) -> np.ndarray:
        """Points marked open whose smaller coordinates with the given point add up to enough shared shingles."""
        first, last = np.searchsorted(self.sizes, [-(-size * percent // 100), size * 100 // percent + 1])
        a, b = first // FAN_OUT, -(-last // FAN_OUT)
        bound = np.minimum(self.nodes[a:b], point).sum(axis=1)
        nodes = a + np.flatnonzero(bound * (100 + percent) >= percent * (size + self.node_sizes[a:b]))
        at = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        at = at[(at >= first) & (at < last)]
        at = at[open_[at]]
        bound = np.minimum(self.points[at], point).sum(axis=1)
        return at[bound * (100 + percent) >= percent * (size + self.sizes[at])]


def link_block(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block with themselves (one side) or with those of another block (two).

    Sets that are connected already aren't compared again, so a group of m near copies costs about m comparisons.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    tree, group, links = PointTree(sets), np.arange(len(sets)), []
    two = len(np.unique(sides)) > 1
    for i, own in enumerate(sets):
        if two and sides[i]:
            continue
        open_ = group != group[i]
        open_ &= sides == 1 if two else np.arange(len(sets)) > i
        for j in tree.search(tree.points[i], len(own), percent, open_):
            if group[j] == group[i]:
                continue
            other = sets[j]
            at = np.searchsorted(other, own)
            shared = int((other[np.minimum(at, len(other) - 1)] == own).sum())
            if shared * 100 >= percent * (len(own) + len(other) - shared):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 3, percent: int = 90,
                  block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row: its id, n_shingles and component_id, the smallest id that links lead to.

    Texts are the sets of their distinct runs of n words (ASCII letters in lower case, split at ASCII white space); a shorter
    text is one shingle. Two texts link when they share at least ``percent`` of all their shingles. Texts without words, and
    null ones, have no shingles, link with nothing and are their own component. Repeated rows are in one component. Ids
    are integers and unique to a text; rows without one make no links but are in the component of equal texts. Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = rows.mapInArrow(lambda batches: _describe(batches, n), "id long, n_shingles long, set_a long, set_b long")
    described = stage(described.withColumn("part", F.spark_partition_id()), "shingle-sets")

    same = ["set_a", "set_b", "n_shingles"]
    first = stage(described.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first")), "first-of-equal-sets")
    named = stage(look_up(described, first, same, "part"), "named-sets")

    # One member of each set of equal texts stands for them. A key links its members to the smallest of them. Keys take
    # more room than the texts they come from, so they are computed for each of their two uses and not written.
    copies = stage(named.where("id <> first").select("id"), "copies")
    # Texts with too many shingles of their own stay out; they would chain all texts that share a common passage.
    distinct = rows.where("id is not null").join(copies, "id", "left_anti")
    sizes = named.where("id = first").select("id", "n_shingles").distinct()
    linkable = stage(can_link(distinct, sizes, n, percent), "linkable-texts")
    keys = only_near_matches(rows, linkable, "id").join(linkable, "id", "left_semi").select("id", "text").mapInArrow(
        lambda batches: _keys(batches, n, percent), "id long, key long")
    met = stage(keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key", "low"), "met-keys")
    families = connected_components(only_near_matches(keys, met, "key").join(met, "key").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct())
    links = _family_links(rows, families, named, percent, n, block_shingles)
    linked = connected_components(links).withColumnRenamed("id", "first")

    components = first.join(linked, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return look_up(named, components, same, "part").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _family_links(rows: DataFrame, families: DataFrame, named: DataFrame, percent: int, n: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(a, b): links within families, block by block.

    A family of more than one block is first cut into classes of size. Sets that can link lie in one class or in two that follow each
    other, so only blocks of these meet, and a family whose texts differ in length takes few tasks more than it has blocks.
    """
    sizes = named.where("id = first").select("id", "n_shingles").distinct()
    members = stage(families.join(sizes, "id"), "families")
    total = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    width = math.log(100 / percent) * (1 + 1e-9) if percent < 100 else 1.0
    size_class = F.when(F.col("total") > block_shingles, F.floor(F.log("n_shingles") / width)).otherwise(0).cast("int")
    members = members.join(total, "component").withColumn("class", size_class).drop("total")
    blocks = members.groupBy("component", "class").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    order = Window.partitionBy("component").orderBy("class")
    beside = lambda shift, step: F.when(shift("class").over(order) == F.col("class") + step, shift("blocks").over(order)).otherwise(0)
    blocks = blocks.withColumns({"below": beside(F.lag, -1), "above": beside(F.lead, 1)})
    members = members.join(blocks, ["component", "class"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def meet(count: str, use: Callable[[Column], list[Column]]) -> Column:
        """A task (class, step to the other class, blocks x and y, own side) for each of some blocks."""
        names = ["class", "step", "x", "y", "side"]
        numbers = F.filter(F.sequence(F.lit(0), F.col(count)), lambda other: other < F.col(count))
        return F.transform(numbers, lambda other: F.struct(*[c.cast("int").alias(name) for name, c in zip(names, use(other), strict=True)]))

    own = F.col("block")
    tasks = F.concat(
        meet("blocks", lambda other: [F.col("class"), F.lit(0), F.least(own, other), F.greatest(own, other), own > other]),
        meet("above", lambda other: [F.col("class"), F.lit(1), own, other, F.lit(0)]),
        meet("below", lambda other: [F.col("class") - 1, F.lit(1), other, own, F.lit(1)]))
    members = members.select("id", "component", F.explode(tasks).alias("task")).select("id", "component", "task.*")
    tasks = only_near_matches(rows, members, "id").join(members, "id").groupBy("component", "class", "step", "x", "y")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the shingles of a group are held, not its texts; ids are copied, as a view would hold on to its whole batch.
        ids, sides, sets = [], [], []
        for batch in batches:
            ids.append(np.array(batch.column("id")))
            sides.append(np.array(batch.column("side")))
            for _, part in shingle_sets(batch.column("text"), n):
                sets += part
        own, at = np.unique(np.concatenate(ids), return_index=True)
        links = link_block(own, np.concatenate(sides)[at], [sets[i] for i in at], percent)
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return tasks.applyInArrow(link, "a long, b long")
