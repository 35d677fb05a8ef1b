"""Every corpus operator and pipeline stage on empty tables, clashing names, repeated rows and very long texts."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hostwatch.llm import byte_pairs, decontamination, exact_dedup, language, ngram_join, quotations, token_files, toxicity, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up text of over a megabyte, longer than the slices in which texts are handled.
LONG = " ".join(f"word{i} größe" for i in range(70_000))
#: Made-up rows: missing and empty texts, a repeated row, and two long texts that differ in their last word.
ROWS = [(1, None, None, None, 0), (2, "", "en", "a", 0), (3, "Who goes there today?", "en", "a", 21), (3, "Who goes there today?", "en", "a", 21),
        (4, LONG + " x", "de", "b", 1), (5, LONG + " y", "de", "b", 1)]


def _tokenizer(name: str) -> str:
    return open(os.path.join(os.environ["TOKENIZER_DIR"], name)).read()


@pytest.fixture(params=["empty", "odd"])
def docs(spark, request):
    return spark.createDataFrame([] if request.param == "empty" else ROWS, DOCS)


def test_toxicity(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id", "source"]).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)


def test_token_files(spark, docs, tmp_dir):
    description = _tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_dir}/files", description, 2)
    rows = token_files.read_token_files(spark, f"{tmp_dir}/files").orderBy("start").collect()
    plain = Tokenizer.from_str(description)
    want = [(i, [*plain.encode(text or "", add_special_tokens=False).ids, 2]) for i, text, *_ in (ROWS if docs.count() else [])]
    assert [(r["doc_id"], list(r["tokens"])) for r in rows] == want


def test_token_files_read_selectively(spark, tmp_dir):
    """Ids are delta-encoded, and one document is read without the row groups and columns of the others."""
    import pyarrow.parquet as pq

    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sequence(F.col("id"), F.col("id") + 300).cast("array<string>")).alias("text"))
    token_files.write_token_files(docs.coalesce(1), f"{tmp_dir}/files", _tokenizer("word_bpe_49k.json"), 2)
    files = [pq.ParquetFile(os.path.join(tmp_dir, "files", f)) for f in os.listdir(f"{tmp_dir}/files") if f.endswith(".parquet")]
    tokens = [file.metadata.row_group(g).column(c) for file in files for g in range(file.num_row_groups) for c in range(5)
              if file.metadata.row_group(g).column(c).path_in_schema.startswith("tokens")]
    assert tokens and all("DELTA_BINARY_PACKED" in c.encodings and c.has_offset_index for c in tokens)
    plan = token_files.read_token_files(spark, f"{tmp_dir}/files").where("doc_id = 7").select("start", "n_tokens")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in text and "tokens:array" not in text and plan.count() == 1


def test_round_trip(spark, docs):
    description = _tokenizer("byte_bpe_50k.json")
    plain, texts = Tokenizer.from_str(description), [text or "" for _, text, *_ in ROWS]
    rows = byte_pairs.encode_and_decode(docs, description, ["n_chars", "doc_id"]).collect()
    assert sorted((r["doc_id"], bytes(r["token_ids"]), r["decoded"]) for r in rows) == sorted(
        (i, struct.pack(f"<{len(ids)}I", *ids), text) for (i, *_), text in zip(ROWS, texts) for ids in [plain.encode(text, add_special_tokens=False).ids] if rows)


def test_quotations(spark, docs):
    messages = docs.select(F.lit(1).alias("conv_id"), F.col("doc_id").alias("turn"), "text", F.lit(0).alias("reply_depth_before"))
    assert quotations.link_quotations(messages).count() == docs.count()


def test_urls_and_languages(spark, docs):
    pages = docs.select("doc_id", F.col("text").alias("url"), F.lit("x").alias("rule"))
    assert url_filter.judge_urls(pages, [url_filter.Rule("block", "net", "/")]).where("verdict IN ('allow', 'block')").count() == docs.count()
    found = language.identify(docs, language.fit(docs), ["doc_id", "lang"], F.col("text"), F.col("lang"), F.col("source"))
    assert found.where("language IS NOT NULL AND probability > 0").count() == docs.count()


def test_long_texts_are_compared_whole(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.similar_texts(docs).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert exact_dedup.exact_duplicates(docs).where("NOT kept").count() == 1  # the empty text; rows that repeat an id stay together
    items = spark.createDataFrame([("end", "größe word69999 größe y"), ("all", "word69999")], "item_id string, text string")
    found = decontamination.find_test_items(docs, items, ["doc_id"]).collect()
    assert {r["doc_id"]: r["item_ids"] for r in found} == {1: [], 2: [], 3: [], 4: ["all"], 5: ["all", "end"]}


def test_names_of_results_are_taken(spark):
    docs = spark.createDataFrame(ROWS[:1], DOCS).withColumnsRenamed({"lang": "language", "source": "score", "n_chars": "n_words"})
    none = F.lit(None).cast("string")
    for use in (lambda: toxicity.score(docs, None, ["score"]), lambda: decontamination.find_test_items(docs, docs, ["n_words"]),
                lambda: language.identify(docs, None, ["language"], F.col("text"), none, none)):
        with pytest.raises(ValueError, match="named like results"):
            use()


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_pipeline_stages(spark, docs, tmp_dir, number):
    """Each stage works on any documents, with a further column that it leaves alone."""
    spark.createDataFrame([("i", "who goes there today")], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    own = docs.withColumn("text_hash", F.lit("x")) if number == 1 else docs.where("doc_id IS NOT NULL")
    name, function = corpus_pipeline.STAGES[number]
    out = function(spark, own, tmp_dir)
    left = sorted(r["doc_id"] for r in out.collect())
    if docs.isEmpty():
        assert left == []
    else:
        assert left == {"language identification": [3, 3, 4, 5], "exact deduplication": [1, 3, 4, 5], "n-gram Jaccard join": [1, 2, 3, 3, 4],
                        "benchmark decontamination": [1, 2, 4, 5], "token ids": [1, 2, 3, 3, 4, 5]}[name]
    if number < 4:
        assert out.columns == own.columns
