"""A uniform shuffle into shards of exact size, planned by a hypergeometric communication matrix.

Rows lie in blocks (by a hash of the row). How many rows each block sends to each slice of each shard is drawn from the
distribution that a uniform permutation of all rows would give. Then every block orders its rows at random and deals
them out by those counts, the slices are exchanged, and every slice orders its rows at random again. Sizes and slots
follow from the matrix, so rows are never counted or sorted as a whole. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.llm.spread import let, stage

#: Most blocks, and most slices, of a shuffle: the broadcast matrix stays below 8 MB at any number of rows.
MAX_BLOCKS = 1024


def _hypergeometric(u: Column, rows: Column, room: Column, sent: Column) -> Column:
    """How many of ``sent`` rows fall into ``room`` of ``rows`` places, for uniform u in [0, 1).

    Inverts the distribution over the counts that lie within eight deviations (and eight more) of the mean; the rest
    weighs less than double precision resolves.
    """
    share = room / rows
    spread = F.sqrt(sent * share * (1 - share) * (rows - sent) / F.greatest(rows - 1, F.lit(1)))
    margin = F.ceil(spread * 8 + 8)
    mean = F.floor(sent * share)

    def draw(x: Column) -> Column:
        def ratio(k: Column) -> Column:
            return (room - k) * (sent - k) / ((k + 1) * (rows - room - sent + k + 1)).cast("double")

        def weigh(s: Column, k: Column) -> Column:
            return F.struct((s["w"] * ratio(k)).alias("w"), (s["sum"] + s["w"]).alias("sum"))

        def find(s: Column, k: Column) -> Column:
            return F.struct((s["w"] * ratio(k)).alias("w"), (s["left"] - s["w"]).alias("left"),
                            F.when(s["left"] > 0, k).otherwise(s["at"]).alias("at"))

        total = F.aggregate(x["counts"], F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum")), weigh,
                            lambda s: s["sum"])
        return let(total, lambda t: F.aggregate(
            x["counts"], F.struct(F.lit(1.0).alias("w"), (u * t).alias("left"), x["counts"][0].alias("at")), find,
            lambda s: s["at"]))

    low = F.greatest(F.lit(0).cast("long"), sent - (rows - room), mean - margin)
    high = F.least(sent, room, mean + margin)
    return let(F.struct(F.sequence(low, high).alias("counts")), draw)


def communication_matrix(block_rows: DataFrame, n_slices: int, first_slot: Callable[[Column], Column],
                         seed: int) -> DataFrame:
    """(slice, counts): rows that each block sends to each slice, drawn together.

    block_rows has one row with ``counts``, the blocks' sizes; first_slot gives the number of places before a slice. The
    slices are halved again and again; each halving draws, block by block, how many of the rows go to the lower half.
    """
    nodes = block_rows.select(F.lit(0).alias("low"), F.lit(n_slices).alias("high"), "counts")
    width = n_slices
    while width > 1:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        start = F.struct(F.lit(0).alias("i"), (first_slot(F.col("high")) - first_slot(F.col("low"))).alias("rows"),
                         (first_slot(middle) - first_slot(F.col("low"))).alias("room"),
                         F.array().cast("array<bigint>").alias("sent"))

        def deal(s: Column, n: Column) -> Column:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("low"), F.col("high"), s["i"]), 11)
            drawn = F.when((n == 0) | (s["room"] == 0), F.lit(0).cast("long")).when(
                s["room"] == s["rows"], n).otherwise(_hypergeometric(bits / float(1 << 53), s["rows"], s["room"], n))
            return let(drawn, lambda k: F.struct((s["i"] + 1).alias("i"), (s["rows"] - n).alias("rows"),
                                                  (s["room"] - k).alias("room"),
                                                  F.concat(s["sent"], F.array(k)).alias("sent")))

        lower = F.aggregate("counts", start, deal, lambda s: s["sent"])
        split = nodes.withColumn("middle", middle).withColumn(
            "lower", F.when(F.col("high") - F.col("low") > 1, lower))
        halves = F.array(F.struct("low", F.col("middle").alias("high"), F.col("lower").alias("counts")),
                         F.struct(F.col("middle").alias("low"), "high", F.zip_with(
                             "counts", "lower", lambda a, b: a - b).alias("counts")))
        nodes = split.select(F.explode(F.when(F.col("lower").isNull(), F.array(F.struct("low", "high", "counts")))
                                       .otherwise(halves)).alias("n")).select("n.*").repartition("low")
        width = (width + 1) // 2
    return nodes.select(F.col("low").alias("slice"), "counts")


def _slice_of(rank: Column, ends: Column, n_slices: int) -> Column:
    """The first slice whose end lies above a rank, by bisection."""
    def halve(s: Column, _: Column) -> Column:
        return let(F.floor((s["a"] + s["b"]) / 2).cast("int"), lambda m: F.when(s["a"] >= s["b"], s).otherwise(
            F.when(ends[m] > rank, F.struct(s["a"].alias("a"), m.alias("b")))
            .otherwise(F.struct((m + 1).alias("a"), s["b"].alias("b")))))

    steps = F.sequence(F.lit(0), F.lit(n_slices.bit_length()))
    start = F.struct(F.lit(0).alias("a"), F.lit(n_slices - 1).alias("b"))
    return F.aggregate(steps, start, halve, lambda s: s["a"])


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add shard (from 0) and slot (from 0, without gaps in a shard) to rows, in uniformly random order.

    Shard sizes differ by one row at most. Rows may hold nulls and may repeat; equal rows are interchangeable. An empty
    table stays empty. Carry an id and small columns here and join the texts afterwards, or carry the texts along. The
    same rows and seed always give the same shuffle. Columns named shard or slot are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = stage(rows.select(F.struct(*columns).alias("row")), "shard-rows")
    total = rows.count()
    n_blocks = min(MAX_BLOCKS, max(1, round(total ** (1 / 3))))
    per_shard = max(1, round(n_blocks / n_shards))
    n_slices = n_shards * per_shard

    def first_slot(piece: Column) -> Column:
        shard = F.floor(piece / per_shard)
        before = shard * (total // n_shards) + F.least(shard, F.lit(total % n_shards))
        size = F.lit(total // n_shards) + (shard < total % n_shards).cast("long")
        return (before + F.floor((piece - shard * per_shard) * size / per_shard)).cast("long")

    blocks = rows.select("row", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(n_blocks)).cast("int").alias("block"))
    sizes = F.transform(F.sort_array(F.collect_list(F.struct("block", "count"))), lambda x: x["count"])
    counts = blocks.groupBy("block").count().agg(sizes.alias("counts"), F.sort_array(F.collect_list("block")).alias("blocks"))
    matrix = communication_matrix(counts.select("counts"), n_slices, first_slot, seed)
    by_block = (matrix.select("slice", F.posexplode("counts").alias("place", "n")).groupBy("place")
                .agg(F.transform(F.sort_array(F.collect_list(F.struct("slice", "n"))), lambda x: x["n"]).alias("n")))
    ends = F.aggregate("n", F.array().cast("array<bigint>"), lambda out, n: F.concat(
        out, F.array(F.coalesce(F.get(out, F.size(out) - 1), F.lit(0)) + n)))
    plan = (counts.select(F.posexplode("blocks").alias("place", "block"))
            .join(by_block.select("place", ends.alias("ends")), "place").select("block", "ends"))

    in_block = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "row"), "row")
    in_slice = Window.partitionBy("slice").orderBy(F.xxhash64(F.lit(seed + 2), "row"), "row")
    dealt = (blocks.withColumn("rank", F.row_number().over(in_block) - 1).join(F.broadcast(plan), "block")
             .select("row", _slice_of(F.col("rank"), F.col("ends"), n_slices).alias("slice")))
    shard = F.floor(F.col("slice") / per_shard).cast("int")
    slot = first_slot(F.col("slice")) - first_slot(shard * per_shard) + F.row_number().over(in_slice) - 1
    return dealt.withColumn("slot", slot).select("row.*", shard.alias("shard"), "slot")
