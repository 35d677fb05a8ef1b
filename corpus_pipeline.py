"""A corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes the result of each as Parquet and
reads it again for the next one, so a stage works on all that the one before it kept and survives lost executors. All stages but
the last return the columns of documents. The first stage drops rows without an id, as nothing could refer to them; of
rows that repeat an id, exact deduplication keeps one.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import byte_pairs, decontamination, exact_dedup, language, ngram_join
from hostwatch.llm.spread import stage


def _without(docs: DataFrame, ids: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The documents but for those with the given ids, or other keys. Written first, the ids have a known size, and Spark broadcasts
    few of them; then texts stay where they are."""
    return docs.join(stage(ids.select(*keys).distinct(), "dropped-ids"), list(keys), "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or id and those whose text is in none of the corpus's languages, if it names any."""
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.col("doc_id").isNotNull()
    model = language.fit(docs)
    if model.languages == [language.UNDETERMINED]:
        return docs.where(readable)
    # Rows may repeat an id with another text, so the text's hash says which of them to drop.
    docs_with_hash = docs.withColumn("text_hash", F.xxhash64("text"))
    found = language.identify(docs_with_hash, model, ["doc_id", "text_hash"], F.col("text"), F.col("lang"), F.col("source"))
    unknown = found.groupBy("doc_id", "text_hash").agg(F.bool_and(F.col("language") == language.UNDETERMINED).alias("unknown")).where("unknown")
    return _without(docs_with_hash.where(readable), unknown, ["doc_id", "text_hash"]).select(*docs.columns)


def _one_row_per_id(docs: DataFrame, found: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep one row of each repeated id: one whose text the fewest other documents have, so that a text found only there stays."""
    texts = found.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text_sha256").agg((F.first("group_size") - F.count("*")).alias("others"))
    chosen = texts.groupBy("doc_id").agg(F.min(F.struct("others", "text_sha256"))["text_sha256"].alias("text_sha256"))
    rows = docs.join(repeated, "doc_id", "left_semi").withColumn("text_sha256", F.sha2(exact_dedup.normalised(F.col("text")), 256))
    once = rows.join(chosen, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return _without(docs, repeated).unionAll(stage(once, "repeated-documents"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each id, and one of the documents that are equal but for white space."""
    found = stage(exact_dedup.exact_duplicates(docs), "exact-duplicates")
    repeated = stage(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        docs = _one_row_per_id(docs, found, repeated)
        found = exact_dedup.exact_duplicates(docs)
    return _without(docs, found.where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    found = ngram_join.similar_texts(docs, n=5, percent=80)
    return _without(docs, found.where("doc_id <> component_id"))


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), ["doc_id"])
    return _without(docs, found.where(F.size("hit_words") > 0))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, with their number."""
    vocabulary = byte_pairs.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return byte_pairs.encode_and_decode(docs, vocabulary, ["doc_id", "lang", "source"], decode=False).select(
        "doc_id", "lang", "source", "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_test_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
