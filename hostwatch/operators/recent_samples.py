"""Samples that favour recent readings, one for each tree of a forest, kept up to date as readings are added.

A reading's weight doubles with every half-life of its time. Drawing readings one after another, with chances in proportion to
their weights, gives the same sample as taking those with the smallest keys E / weight, where E is an exponential random number of the
reading and the tree (Efraimidis and Spirakis, 2006). Keys come from hashes of ids, so they never change: the sample of old and
new readings together lies in the old sample and the new readings, and any batches lead to the same one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch import schema as S
from hostwatch.functions.timestamps import MICROS_PER_DAY, epoch_micros
from hostwatch.session import staged
from hostwatch.sources import versions

SAMPLES = "tree int, key double, id bigint, timestamp timestamp_ntz, " + ", ".join(f"{f} double" for f in S.FEATURES)


def _exponential(*seeds: Column) -> Column:
    """An exponential random number from a hash, always above 0."""
    uniform = F.xxhash64(*seeds) / F.lit(2.0 ** 64) + 0.5
    return -F.log(F.greatest(F.least(uniform, F.lit(1 - 2.0 ** -53)), F.lit(2.0 ** -60)))


def _candidates(rows: DataFrame, bound: float, trees: int, half_life_days: float, seed: int) -> DataFrame:
    """A row for each tree and reading with a key under ``bound``. Keys are logarithms, as weights grow without end."""
    # The smallest of a reading's numbers over all trees comes first, as one number; most readings end there. The others exceed it by
    # exponential numbers again, as these have no memory.
    least = _exponential(F.lit(seed), F.col("id")) / trees
    weight = epoch_micros("timestamp") * (math.log(2) / MICROS_PER_DAY / half_life_days)
    near = rows.withColumns({"_least": least, "_weight": weight}).where(F.log("_least") - F.col("_weight") < bound)
    owner = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(trees))
    more = F.when(F.col("tree") == owner, 0.0).otherwise(_exponential(F.lit(seed + 2), F.col("id"), F.col("tree")))
    keys = near.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))).withColumn("key", F.log(F.col("_least") + more) - F.col("_weight"))
    return keys.where(F.col("key") < bound).select("tree", "key", "id", "timestamp", *S.FEATURES)


def _smallest(keys: DataFrame, size: int) -> DataFrame:
    """The rows of each tree with the smallest keys. Spark keeps as many of each task before its shuffle."""
    rank = F.row_number().over(Window.partitionBy("tree").orderBy("key", "id"))
    return keys.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")


def add_readings(spark: SparkSession, rows: DataFrame, store: str, trees: int = S.N_ESTIMATORS, size: int = S.MAX_SAMPLE_SIZE,
                 half_life_days: float = 7.0, seed: int = S.SEED) -> DataFrame:
    """Add readings (id, timestamp and features, all present) to the samples kept at ``store``, made if absent, and return all samples.

    Readings that were added before aren't read again, and adding some of them twice changes nothing.
    """
    before, version = versions.read_version(spark, store, SAMPLES)
    before = spark.createDataFrame([], SAMPLES) if before is None else before
    held = before.groupBy("tree").agg(F.count(F.lit(1)).alias("n"), F.max("key").alias("k")).agg(F.count_if(F.col("n") >= size).alias("full"), F.max("k").alias("k")).first()
    if held["full"] == trees:
        # Samples are full, so a new reading must beat the largest key in one of them.
        found = _candidates(rows, held["k"], trees, half_life_days, seed)
    else:
        found = _first_candidates(rows, trees, size, half_life_days, seed)
    return versions.write_version(_smallest(before.unionByName(found).dropDuplicates(["tree", "id"]), size), store, version + 1)


def _first_candidates(rows: DataFrame, trees: int, size: int, half_life_days: float, seed: int) -> DataFrame:
    """Enough readings for each tree's first sample: those under a bound that about twice as many keys meet, or more where that fails."""
    scale = math.log(2) / MICROS_PER_DAY / half_life_days
    span = rows.agg(F.count(F.lit(1)).alias("n"), F.max(epoch_micros("timestamp")).alias("last")).first()
    if span["n"] == 0:
        return _candidates(rows, math.inf, trees, half_life_days, seed)
    total = rows.agg(F.sum(F.exp((epoch_micros("timestamp") - span["last"]) * scale)).alias("w")).first()["w"]
    bound, wanted = math.log(2 * size / total) - span["last"] * scale, min(size, span["n"])
    while True:
        found = staged(_candidates(rows, bound, trees, half_life_days, seed), "sample_candidates")
        counts = found.groupBy("tree").count().agg(F.count(F.lit(1)).alias("trees"), F.min("count").alias("least")).first()
        if counts["trees"] == trees and counts["least"] >= wanted:
            return found
        bound += 2.0
