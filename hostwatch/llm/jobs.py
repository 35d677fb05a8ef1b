"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm import (byte_pairs, decontamination, exact_dedup, filter_audit, hard_negatives, language, ngram_join,
                           shard_shuffle, token_files, toxicity, url_filter, vantage_trees)
from hostwatch.session import scratch_path

SHARDS = 8
#: Ends each document in token files.
END_ID = 2
#: Score from which a text is called toxic.
TOXIC_SCORE = 0.7
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, a third of all."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on the labels that aren't held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    classifier = toxicity.fit(docs, labels.where(~_held_out()))
    return toxicity.score(docs, classifier, ["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def token_sequence(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in order of id; return where each starts, its length and a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    description = byte_pairs.read_vocabulary(spark, tokenizer or _tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(_table(spark, folder, "documents"), path, description, END_ID)
    return token_files.with_checksum(token_files.read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def shuffled_shards(spark: SparkSession, folder: str, n_shards: int = SHARDS) -> DataFrame:
    """Deal all documents at random into shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_shuffle.shuffle_into_shards(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark items, and in which."""
    found = decontamination.find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode all documents and decode them again; return digests of the ids and of the decoded texts."""
    description = byte_pairs.read_vocabulary(spark, vocabulary or _tokenizer("byte_bpe_50k.json"))
    return byte_pairs.encode_and_decode(_table(spark, folder, "documents"), description, ["doc_id"]).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the rules above or else by its words."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each page, from its text, its markup and its host. The model learns from the documents."""
    model = language.fit(_table(spark, folder, "documents"))
    pages = _table(spark, folder, "pages")
    html = F.col("html")
    pages = pages.select("page_id", language.visible_text(html).alias("text"), language.markup_language(html).alias("declared"),
                         url_filter.url_parts(F.col("url"))[0].alias("host"))
    return language.identify(pages, model, ["page_id", "host", "declared"], F.col("text"), F.col("declared"), F.col("host"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the component of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order: how many good and toxic documents go, and each filter's share."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.with_failures(_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit_filters(rows, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = _table(spark, folder, "embeddings")
    return vantage_trees.nearest_vectors(rows, rows.where("vec_id % 100 = 0"), k=10)


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of all labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, folder, "embeddings").withColumn("label", moved), "id % 100 = 0")
