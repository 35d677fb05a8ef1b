"""Conversations in reply order, rebuilt from the quotations in their messages.

Lines that start with ``>`` are quoted, and more signs mean older messages. Each quoted passage is normalised and hashed
line by line and joined to the latest earlier message that wrote those lines. The message found for the fewest signs is the parent;
the chain of parents gives each message its thread and its depth. Quoted lines are removed from the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.llm.spread import look_up, only_near_matches, stage

#: Quote signs at the start of a line, with blanks between them.
QUOTE_SIGNS = r"^[ \t]*>[> \t]*"


def quote_level(line: Column) -> Column:
    """How many quote signs a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_SIGNS, 0), r"[^>]", ""))


def line_hash(line: Column) -> Column:
    """Hash of a line without quote signs, letter case and extra white space; null if nothing else is in it."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE_SIGNS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def parse_quotes(messages: DataFrame, text_col: str) -> DataFrame:
    """Add lines: level and hash of each line, and own_text: the text without quoted lines."""
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\r?\n")
    return messages.withColumn("lines", F.transform(lines, lambda x: F.struct(quote_level(x).alias("level"), line_hash(x).alias("hash")))).withColumn(
        "own_text", F.trim(F.array_join(F.filter(lines, lambda x: quote_level(x) == 0), "\n")))


def link_quotations(messages: DataFrame, order: Sequence[str] = ("conv_id", "turn"), text_col: str = "text") -> DataFrame:
    """Per message: its columns, with the text free of quotes, and quote_depth, reply_to, thread and reply_depth.

    The columns of order identify a message and say which came first; the first of them names its conversation. reply_to
    and thread have these columns: thread is the message that a chain of replies began with, and reply_depth the length of
    that chain. Sorting by thread, reply_depth and order gives the conversations. quote_depth is the deepest quotation.

    A quoted line belongs to the latest earlier message of the same conversation that wrote it, else to the first anywhere if
    that came before. The parent is the message with most lines of the quotation, then the latest; lines that several earlier
    messages of the conversation wrote count only where no other line decides. Where the messages
    quoted at one level are empty or missing, the next level names the parent. A quotation of nothing known leaves a message
    without a parent, as do null texts. Repeated rows are returned as often as they came.
    """
    order = list(order)
    rows = parse_quotes(messages.select(F.struct(*messages.columns).alias("message"), F.struct(*order).alias("key"),
                                        F.col(text_col).alias("text")), "text")
    rows = stage(rows.withColumn("part", F.spark_partition_id()).drop("text"), "parsed-messages")
    lines = rows.select("key", "part", F.col("key")[order[0]].alias("conversation"), F.explode("lines").alias("line")).select(
        "key", "part", "conversation", "line.*").where("hash is not null")

    written, quoted = lines.where("level = 0"), lines.where("level > 0")
    near = written.groupBy("conversation", "hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    far = near.groupBy("hash").agg(F.min("first").alias("far"))
    quoted = look_up(look_up(quoted, near, ["conversation", "hash"], "part"), far, ["hash"], "part")
    # Only where a line was written both before and after its quotation must the writers in between be searched.
    between = (F.col("first") < F.col("key")) & (F.col("last") >= F.col("key"))
    source = F.when(F.col("last") < F.col("key"), F.col("last")).when(F.col("far") < F.col("key"), F.col("far"))
    quoted = quoted.select("key", "level", "first", F.when(between, F.col("conversation")).alias("conversation"),
                           F.when(between, F.col("hash")).alias("hash"), F.when(~F.coalesce(between, F.lit(False)), source).alias("source"))
    quoted = stage(quoted.where("hash is not null or source is not null").groupBy(*quoted.columns).count(), "quoted-lines")
    searched = _latest_writers(quoted.where("hash is not null"), written)
    sure = F.when(F.col("source") > F.col("first"), 0).otherwise(F.col("count"))
    parents = (quoted.where("hash is null").select(*searched.columns).unionAll(searched)
               .groupBy("key", "level", "source").agg(F.sum(sure).alias("sure"), F.sum("count").alias("count"))
               .groupBy("key").agg(F.max(F.struct(-F.col("level"), "sure", "count", "source"))["source"].alias("reply_to")))

    threads = _chains(parents)
    depth = F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0))
    columns = [F.col("own_text").alias(c) if c == text_col else F.col("message")[c].alias(c) for c in messages.columns
               if c.lower() not in ("quote_depth", "reply_to", "thread", "reply_depth")]
    return rows.join(threads, "key", "left").select(
        *columns, depth.alias("quote_depth"), "reply_to", F.coalesce("thread", "key").alias("thread"),
        F.coalesce("reply_depth", F.lit(0).cast("long")).alias("reply_depth"))


def _latest_writers(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """(key, level, first, source, count) of quoted lines, source being the last message before key that wrote the line.

    Quoted and written lines are sorted together and cut into ranges of like size, so a line that is in very many messages of
    a conversation is spread over many tasks. Each range takes over the last writer from the ranges before it.
    """
    line = ["conversation", "hash"]
    writers = only_near_matches(written.select(*line, "key"), quoted, "hash").select(*line, "key").distinct()
    rows = quoted.drop("source").unionByName(writers.withColumn("writer", F.col("key")), allowMissingColumns=True)
    rows = stage(rows.repartitionByRange(*line, "key").withColumn("range", F.spark_partition_id()), "line-ranges")

    earlier = Window.partitionBy(*line).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*line, "range").agg(F.max("writer").alias("end")).select(*line, "range", F.max("end").over(earlier).alias("carried"))
    # A message that also writes the line it quotes comes after its quotation, so it is not its own source.
    so_far = Window.partitionBy(*line, "range").orderBy("key", F.col("writer").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("inside", F.last("writer", ignorenulls=True).over(so_far)).where("writer is null")
    return found.join(carried, [*line, "range"]).select("key", "level", "first", F.coalesce("inside", "carried").alias("source"), "count")


def _chains(parents: DataFrame) -> DataFrame:
    """(key, reply_to, thread, reply_depth) by doubling: each round looks twice as far up. Parents come before their
    replies, so there are no circles, and the number of rounds grows with the logarithm of the longest chain."""
    chains = stage(parents.select("key", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("reply_depth"),
                                  F.spark_partition_id().alias("part")), "reply-chains")
    while True:
        above = chains.select(F.col("key").alias("thread"), F.col("thread").alias("further"), F.col("reply_depth").alias("more"))
        longer = stage(look_up(chains, above, ["thread"], "part").select(
            "key", "reply_to", F.coalesce("further", "thread").alias("thread"),
            (F.col("reply_depth") + F.coalesce("more", F.lit(0))).alias("reply_depth"), "part", F.col("further").isNotNull().alias("moved")), "reply-chains")
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return chains.drop("part")
