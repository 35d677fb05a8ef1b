"""Token ids as Parquet list columns that can be read selectively.

Documents are range-partitioned and sorted by id, encoded, and written with delta-encoded ids (or dictionaries), small row
groups and Parquet's page indexes, so a reader of a few documents or of the counts alone skips the other pages and
columns. Each row also holds where its tokens start in its file; with the files' totals that gives the place in the whole
sequence without another sort.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.piece_cache import PieceCache, text_groups

#: Bytes of a row group and of a page.
ROW_GROUP_BYTES, PAGE_BYTES = 32 << 20, 256 << 10

#: Characters whose lower case is one character that composes with nothing after it, digits, white space, and two marks.
COMMON = frozenset(" \t\n\r.,0123456789") | {c for c in map(chr, range(0x130)) if c.isalpha() and len(c.lower()) == 1}
_MARKS = re.compile(r"[.,][.,]")


class WordEncoder:
    """The ids that a tokenizers file gives to texts, for tokenizers that drop white space between words."""

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.cache = PieceCache(self._split, self._encode)

    @staticmethod
    def _split(text: str) -> list[str]:
        """Parts of a text that are encoded alone: words between white space.

        Texts of common letters, digits, dots and commas are first put in lower case, with marks apart from words, as the
        tokenizer does; so fewer words differ. Python also splits at the separators 1C to 1F, which the tokenizer keeps.
        """
        if COMMON.issuperset(text) and not _MARKS.search(text):
            text = text.lower().replace(".", " .").replace(",", " ,")
        elif any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]
        return text.split()

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Lower-case ASCII letters go straight to the tokenizer's merges: nothing else changes them."""
        out, others, tokenize = [b""] * len(words), [], self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha() and word.islower():
                out[i] = array("I", [token.id for token in tokenize(word)]).tobytes()
            else:
                others.append(i)
        for i, e in zip(others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False), strict=True):
            out[i] = array("I", e.ids).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.cache.ids(texts)


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    """One encoder for each Python worker, with its cache of words."""
    return WordEncoder(description)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", dictionary: bool = False) -> None:
    """Write one row per document: id, n_tokens, tokens, and part and part_start (its file, and the tokens before it there).

    tokenizer is the text of a tokenizers file. Each document's ids end with end_id; null and empty texts have only that.
    Rows are in ascending order of id, nulls first, over the files in order of their names; repeated ids stay, in any
    order among themselves. Other columns are not read.
    """
    spark = docs.sparkSession
    spread = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, part = _encoder(spread.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first, texts in text_groups(batch.column("text")):
                ids = [x + end for x in encoder.encode(texts)]
                ends = np.cumsum([len(x) // 4 for x in ids])
                counts = np.diff(ends, prepend=0)
                tokens = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(ids)), pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(before + ends - counts), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), tokens)],
                    ["id", "part", "part_start", "n_tokens", "tokens"])
                before += int(ends[-1])

    out = T.StructType([rows.schema["id"], T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
                        T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    (rows.mapInArrow(run, out).withColumnRenamed("id", id_col).write
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", str(dictionary).lower())
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files with start, the number of tokens of all documents before each.

    Reads only the columns that are used: starts and counts need none of the ids. Of the files' totals there is one row a
    file.
    """
    files = spark.read.parquet(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    return files.join(F.broadcast(totals), "part").withColumn("start", F.col("before") + F.col("part_start")).drop(
        "part", "part_start", "before")


def with_checksum(documents: DataFrame, column: str = "ids_crc32") -> DataFrame:
    """Replace tokens by the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in documents.columns if c != "tokens"]
    out = T.StructType([*(documents.schema[c] for c in kept), T.StructField(column, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            cuts, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(ids[a:b].data) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, column])

    return documents.mapInArrow(run, out)
