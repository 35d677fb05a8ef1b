"""Exact deduplication by a tree merge of sorted digest runs.

Every scan partition makes a run: one row per text digest with the best row that has it. Runs are then merged in
binomial rounds. In each round, runs whose numbers agree but for their last bits meet, dealt over the tasks by digest,
and one pass over the sorted rows keeps the best row of each digest. A digest that a third of all rows share is one row
per run from the start, and no task ever holds whole runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.spread import look_up, stage

#: The characters [\x20\x09-\x0D], which do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: log2 of the number of runs that are merged at once.
FAN_IN_BITS = 3


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: run (number of its scan partition), digest, normalised bytes, and rank (longer texts, then smaller ids, first)."""
    text = normalised(F.col(text_col))
    rank = F.struct((-F.coalesce(F.char_length(text_col), F.lit(0))).alias("shortness"), F.col(id_col).alias("id"))
    return docs.select(F.spark_partition_id().alias("run"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.octet_length(text).alias("size"), rank.alias("rank"))


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """(digest, size, best rank, group_size) from runs numbered below n_runs.

    Equality is verified at every level by the 256-bit digest together with the normalised size. The minimum of a
    struct makes Spark sort each task's rows and merge them in one pass.
    """
    keys = ["run", "digest", "size"]
    merged = runs.groupBy(*keys).agg(F.min("rank").alias("best"), F.count("*").alias("group_size"))
    for _ in range(0, max(n_runs - 1, 0).bit_length(), FAN_IN_BITS):
        merged = (merged.withColumn("run", F.shiftright("run", FAN_IN_BITS))
                  .groupBy(*keys).agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without ASCII white space; null is an empty text. Of equal texts the one
    with the most characters stays, then the smallest id. Rows that repeat an id and text are one group; each of them is
    marked as kept if its id is, so a repeated id must be dropped by its reader. An empty table gives no rows. Other
    columns are not read.
    """
    runs = stage(digest_runs(docs, id_col, text_col), "digest-runs")
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    best = merge_runs(runs, n_runs)
    return look_up(runs, best, ["digest", "size"], "run").select(
        F.col("rank.id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        F.col("rank.id").eqNullSafe(F.col("best.id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
