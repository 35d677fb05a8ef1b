"""Encoding of every character, and test items that share passages."""

from __future__ import annotations

import os
import struct
import time
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostwatch.llm import byte_pairs, decontamination


def test_every_character_is_encoded_as_by_the_library():
    """All characters that either Unicode table knows, next to letters, digits, signs and blanks."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, library = byte_pairs.BytePairs(open(path).read()), Tokenizer.from_file(path)
    known = [c for c in map(chr, range(0x110000)) if not 0xD800 <= ord(c) < 0xE000 and (unicodedata.category(c) != "Cn" or regex.match(r"[\p{L}\p{N}]", c))]
    # Private-use characters are alike; a few stand for all.
    known = [c for c in known if not 0xE010 <= ord(c) < 0xF8F0 and ord(c) < 0xF0010]
    texts = ["".join(f"a{c}1{c}!{c} {c}" for c in known[i:i + 500]) for i in range(0, len(known), 500)]
    wrong = [i for i, (a, b) in enumerate(zip(ours.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True))
             if a != struct.pack(f"<{len(b.ids)}I", *b.ids)]
    assert len(known) > 150_000 and not wrong and ours.disputed


def test_columns_named_like_results(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, token_ids string")
    with pytest.raises(ValueError, match="token_ids"):
        byte_pairs.encode_and_decode(docs, "", ["doc_id", "token_ids"])


def test_items_that_share_a_passage(spark):
    """Made-up items: 8,000 with one opening. A document with it takes about as long as with a single item."""
    opening = "choose the best answer to each of the following questions about rivers and"
    items = spark.range(8000).select(F.col("id").cast("string").alias("item_id"), F.concat(F.lit(f"{opening} question "), "id").alias("text"))
    docs = spark.createDataFrame([(1, f"Now {opening} question 17"), (2, f"{opening} lakes"), (3, "choose the best answer")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_test_items(docs, items, ["doc_id"]).collect()}
    assert [len(found[i]["item_ids"]) for i in (1, 2, 3)] == [8000, 8000, 0]
    assert [[tuple(s) for s in found[i]["hit_words"]] for i in (1, 2, 3)] == [[(1, 16)], [(0, 13)], []]
    known = decontamination.Items([str(i) for i in range(8000)], [f"{opening} question {i}" for i in range(8000)], 10)
    assert len(known.windows[0].hashes) < 16_100 and len(known.owners) == 8001
    _, data, offsets = next(decontamination.text_slices(decontamination.pa.array([opening] * 200)))
    words = decontamination.Words(data, offsets, decontamination.LETTERS_DIGITS)
    began = time.perf_counter()
    assert sum(1 for _ in known.hits(words, data)) == 200 * 4
    assert time.perf_counter() - began < 1


def test_spans_are_removed(spark):
    items = spark.createDataFrame([("i", "two three"), (None, "Größe"), ("none", None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "Eins two, Three. GRÖßE größe Größe x", "y")], "doc_id long, text string, n string")
    found = decontamination.find_test_items(docs, items, ["doc_id", "text", "n"])
    row = found.withColumn("left", decontamination.remove_spans(F.col("text"), F.col("hit_bytes"))).first()
    assert row["item_ids"] == ["i"] and row["left"] == "Eins . GRÖßE  x"
