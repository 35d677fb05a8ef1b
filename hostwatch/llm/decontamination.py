"""Benchmark decontamination: find the words of documents that also stand in test items, and remove them.

The items' windows of words are hashed, sorted and broadcast. Tasks hash every window of their documents at once, look
them up, and compare the words of each hit with those of the item. Items of more than ``ITEM_BYTES`` text are broadcast
in several blocks, one after the other, so that no broadcast grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.spread import check_columns
from hostwatch.llm.words import LETTERS_DIGITS, LOWER, Words, text_slices

WINDOW_WORDS = 10
#: Text of the items that are broadcast at once.
ITEM_BYTES = 8 << 20
_SIFT = np.uint64((1 << 20) - 1)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@dataclass
class ItemWindows:
    """The different windows of one length: sorted hashes, a word that each starts with, and the number of its set of items."""

    length: int
    hashes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    sieve: np.ndarray


class Items:
    """Windows of test items, for looking up those of documents."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        _, self.data, offsets = next(text_slices(pa.array(texts, pa.large_string()), 1 << 62))
        self.words = Words(self.data, offsets, LETTERS_DIGITS)
        self.windows: list[ItemWindows] = []
        #: The sets of items that windows stand in. Windows of a passage that many items share have one set.
        self.owners: list[frozenset[str]] = []
        numbers: dict[tuple[int, ...], int] = {}
        for length in range(1, window + 1):
            first, hashes = self.words.windows(length)
            rows = self.words.rows[first]
            fits = (self.words.counts[rows] == length) if length < window else np.ones(len(first), dtype=bool)
            if not fits.any():
                continue
            order = np.lexsort((rows[fits], hashes[fits]))
            first, hashes, rows = first[fits][order], hashes[fits][order], rows[fits][order]
            starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            kept: list[tuple[int, int]] = []
            for a, b in zip(starts, [*starts[1:], len(hashes)]):
                # Windows with one hash are nearly always equal; if not, each keeps its own entry.
                equal = {b"": [a]} if b == a + 1 else {}
                for i in range(a, b) if b > a + 1 else ():
                    equal.setdefault(spelled(self.data, self.words, first[i], length), []).append(i)
                for same in equal.values():
                    key = (int(rows[same[0]]),) if len(same) == 1 else tuple(np.unique(rows[same]).tolist())
                    if key not in numbers:
                        numbers[key] = len(self.owners)
                        self.owners.append(frozenset(ids[i] for i in key if ids[i] is not None))
                    kept.append((same[0], numbers[key]))
            at, owners = np.array(kept).T
            sieve = np.zeros(int(_SIFT) + 1, dtype=bool)
            sieve[hashes & _SIFT] = True
            self.windows.append(ItemWindows(length, hashes[at], first[at], owners, sieve))

    def hits(self, words: Words, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, number of words, number of the set of items) of each window of the documents that stands in an item."""
        for known in self.windows:
            first, hashes = words.windows(known.length)
            maybe = known.sieve[hashes & _SIFT]
            first, hashes = first[maybe], hashes[maybe]
            low, high = (np.searchsorted(known.hashes, hashes, side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low):
                own = spelled(data, words, first[i], known.length)
                for j in range(low[i], high[i]):
                    if spelled(self.data, self.words, known.first[j], known.length) == own:
                        yield int(first[i]), known.length, int(known.owners[j])


def spelled(data: np.ndarray, words: Words, first: int, length: int) -> bytes:
    """The lower-cased words of a window, with one blank between them."""
    return b" ".join(LOWER[data[words.starts[i]:words.ends[i]]].tobytes() for i in range(first, first + length))


def _scan(batches: Iterator[pa.RecordBatch], items: Items, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            words = Words(data, offsets, LETTERS_DIGITS)
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            found: list[set[int]] = [set() for _ in words.counts]
            for first, length, owners in items.hits(words, data):
                covered[first] += 1
                covered[first + length] -= 1
                found[words.rows[first]].add(owners)
            hit = np.cumsum(covered)[:-1] > 0
            starts, ends = hit.copy(), hit.copy()
            same = words.rows[1:] == words.rows[:-1]
            starts[1:] &= ~(hit[:-1] & same)
            ends[:-1] &= ~(hit[1:] & same)
            starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
            text_start = words.offsets[words.rows[starts]]
            byte_start = offsets[words.rows[starts]]

            def spans(a: np.ndarray, b: np.ndarray, starts=starts, words=words) -> pa.Array:
                at = np.searchsorted(starts, words.offsets).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays(
                    [pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64))], ["start", "end"]))

            kept = batch.slice(row, len(words.counts))
            yield pa.RecordBatch.from_arrays([
                kept.column("row"), pa.array(words.counts.astype(np.int64)),
                spans(starts - text_start, ends + 1 - text_start),
                spans(words.starts[starts] - byte_start, words.ends[ends] - byte_start),
                pa.array([sorted(set().union(*map(items.owners.__getitem__, x))) for x in found], pa.list_(pa.string()))], schema=schema)


def find_test_items(docs: DataFrame, items: DataFrame, columns: list[str], text_col: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
                    item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Per document: the given columns, n_words, hit_words and hit_bytes (spans from start to before end), item_ids.

    Words are runs of ASCII letters and digits and of other characters beyond ASCII, in lower case. A window is
    ``window`` words of an item in a row, or the whole item if it has fewer. Null texts have no words; items without words
    are found nowhere; items without an id mark words but aren't listed. Item ids are distinct and sorted as strings.
    Repeated documents are each reported. A given column that is named like a result is an error.
    """
    check_columns(columns, ["n_words", "hit_words", "hit_bytes", "item_ids"])
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    n_blocks = -(-size // item_bytes) or 1
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))
    out = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("hit_words", SPANS),
                        T.StructField("hit_bytes", SPANS), T.StructField("item_ids", T.ArrayType(T.StringType()))])
    found = None
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toPandas()
        known = spark.sparkContext.broadcast(Items(
            [None if x is None else str(x) for x in own["id"]], [x or "" for x in own["text"]] or [""], window))

        def scan(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                schema = pa.schema([("row", first.schema.field("row").type), ("n_words", pa.int64()),
                                    ("hit_words", _SPANS_ARROW), ("hit_bytes", _SPANS_ARROW),
                                    ("item_ids", pa.list_(pa.string()))])
                yield from _scan((b for part in ((first,), batches) for b in part), known.value, schema)

        part = rows.mapInArrow(scan, out)
        found = part if found is None else found.unionAll(part)
    if n_blocks > 1:
        found = _join_blocks(found, n_blocks)
    return found.select("row.*", "n_words", "hit_words", "hit_bytes", "item_ids")


_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _join_blocks(found: DataFrame, n_blocks: int) -> DataFrame:
    """One row per document from its rows of each block; spans that overlap become one."""
    def merged(spans: str) -> Column:
        def add(out: Column, x: Column) -> Column:
            last = F.get(out, F.size(out) - 1)
            longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
            return F.when((F.size(out) > 0) & (x["start"] <= last["end"]), F.concat(
                F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(out, F.array(x)))
        return F.aggregate(F.sort_array(F.flatten(F.collect_list(spans))),
                           F.array().cast("array<struct<start:bigint,end:bigint>>"), add).alias(spans)

    return (found.groupBy("row", "n_words").agg(
        merged("hit_words"), merged("hit_bytes"), (F.count("*") / n_blocks).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte spans."""
    raw = text.cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("out"))
    return F.aggregate(spans, start, lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(
        raw, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int"))).alias("out")),
        lambda s: F.concat(s["out"], F.substring(raw, (s["at"] + 1).cast("int"), F.length(raw)))).cast("string")
