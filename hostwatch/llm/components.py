"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.spread import stage

#: A node is a hub if it has more than one in this many of all edges, so there are fewer hubs than that.
MOST_HUBS = 10_000


def _with_lowest(edges: DataFrame, limit: float) -> DataFrame:
    """Edges (a, b) with low, the smallest of a and all its neighbours b.

    Edges of nodes with more than limit edges stay where they are: these nodes are few, so their values are broadcast. All other
    edges are dealt by node.
    """
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"), F.count("*").alias("degree"))
    hubs, others = F.broadcast(lowest.where(F.col("degree") > limit)), lowest.where(F.col("degree") <= limit)
    return edges.join(hubs, "a").unionAll(edges.join(hubs, "a", "left_anti").join(others, "a")).drop("degree")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in edges (a, b): the smallest id that can be reached.

    Each round links every node to the smallest of its neighbours, first for the larger neighbours and then for the smaller
    ones, until nothing changes. Components shrink to stars within a number of rounds that grows with the logarithm of
    their size. Edges from a node to itself and null ids are left out. A node's edges are never gathered in one task, however
    many it has.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = lambda: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, state()
    while now[0] and now != before:
        # Both directions of each edge are looked at, which makes twice as many rows.
        limit = 2 * now[0] / MOST_HUBS
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stage(_with_lowest(both, limit).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "larger-neighbours")
        edges = stage(_with_lowest(large, limit).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "edges")
        before, now = now, state()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
