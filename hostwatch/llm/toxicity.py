"""Toxicity scores from a linear classifier on character n-grams, scaled by their naive Bayes log-count ratios.

An n-gram's log-count ratio compares the shares of toxic and of other training texts that have it. The most telling
n-grams become features whose value is that ratio where they occur, and logistic regression weighs them. Training uses a
bounded sample of the labelled texts; scoring reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.spread import check_columns
from hostwatch.llm.words import Characters, text_slices

#: Lengths of the n-grams, and log2 of the number of their hashes.
LENGTHS, HASH_BITS = (3, 4, 5), 20
#: Expected size of the training sample, and most features.
TRAINING_ROWS, FEATURES = 20_000, 4_096
#: Least absolute log-count ratio of a feature, and how many of its standard errors it must lie from zero.
LEAST_RATIO, LEAST_ERRORS = 1.0, 3.5


@dataclass
class Classifier:
    """slot: the feature of each n-gram hash, or -1; weight: what each feature adds to the log-odds."""

    slot: np.ndarray
    weight: np.ndarray
    bias: float


def _distinct(values: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Each value once; scratch has a place for every value."""
    order = np.arange(len(values), dtype=scratch.dtype)
    scratch[values] = order
    return values[scratch[values] == order]


def _grams(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    for first, data, offsets in text_slices(texts):
        characters = Characters(data, offsets)
        yield first, [characters.grams(n, HASH_BITS) for n in LENGTHS]


def _features(texts: pa.Array, slot: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, grams in _grams(texts):
        found = []
        for hashes, offsets in grams:
            slots = slot[hashes]
            at = np.flatnonzero(slots >= 0)
            found.append((slots[at], np.searchsorted(at, offsets)))
        for i in range(len(found[0][1]) - 1):
            yield np.unique(np.concatenate([slots[cuts[i]:cuts[i + 1]] for slots, cuts in found]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that have each n-gram hash."""
    counts, scratch = np.zeros((2, 1 << HASH_BITS), np.int64), np.zeros(1 << HASH_BITS, np.int32)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, grams in _grams(batch.column("text")):
            for i in range(len(grams[0][1]) - 1):
                own = np.concatenate([hashes[cuts[i]:cuts[i + 1]] for hashes, cuts in grams])
                counts[int(toxic[first + i])][_distinct(own, scratch)] += 1
    at = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[1][at]), pa.array(counts[0][at])], ["gram", "toxic", "other"])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        training_rows: int = TRAINING_ROWS) -> Classifier:
    """Train on a sample of about training_rows labelled texts, chosen by a hash of their ids.

    Labels are 0 or 1; null labels are left out, and of several labels of one id the highest counts. The sample of ids and
    labels is broadcast; its size does not grow with the data. Without labels of both kinds every text scores alike.
    """
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("toxic"))
    total = labels.count()
    chosen = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30)) < int(min(1.0, training_rows / max(total, 1)) * (1 << 30))
    sample = F.broadcast(labels.where(chosen))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).select("toxic", "text")

    n = {bool(r["toxic"]): r["count"] for r in texts.groupBy("toxic").count().collect()}
    rate = lambda count, kind: (F.col(count) + 1) / (n.get(kind, 0) + 2)
    ratio = F.log(rate("toxic", True) / rate("other", False))
    counts = texts.mapInArrow(_count, "gram long, toxic long, other long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    error = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    telling = (counts.withColumn("ratio", ratio).where(F.abs("ratio") >= F.greatest(F.lit(LEAST_RATIO), LEAST_ERRORS * error))
               .orderBy(F.desc(F.col("ratio") * (rate("toxic", True) - rate("other", False))), "gram").limit(FEATURES)
               .select("gram", "ratio").toPandas())
    slot = np.full(1 << HASH_BITS, -1, np.int16)
    slot[telling["gram"].to_numpy(np.int64)] = np.arange(len(telling))
    spread = docs.sparkSession.sparkContext.broadcast(slot)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32) for x in _features(batch.column("text"), spread.value)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    rows = texts.mapInArrow(features, "toxic int, features array<int>").toPandas()
    weight, bias = _regress(rows["features"].tolist(), rows["toxic"].to_numpy(np.float64), telling["ratio"].to_numpy(np.float64))
    return Classifier(slot, weight, bias)


def _regress(features: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = 400, rate: float = 0.02,
             penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam over all rows; the weights returned include the ratios."""
    if not len(toxic):
        return np.zeros(len(ratio)), 0.0
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    column = np.concatenate([np.asarray(x, np.int64) for x in features])
    value = ratio[column]
    w, mean, square = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):
        odds = np.bincount(row, w[column] * value, len(toxic)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic) / len(toxic)
        slope = np.append(np.bincount(column, error[row] * value, len(ratio)) + penalty * w[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-12)
    return w[:-1] * ratio, float(w[-1])


def score(docs: DataFrame, classifier: Classifier, columns: list[str], text_col: str = "text") -> DataFrame:
    """The given columns and score, from 0 to 1. Empty and null texts have the score of a text without features. A given column named
    score is an error."""
    check_columns(columns, ["score"])
    spread = docs.sparkSession.sparkContext.broadcast(classifier)
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = spread.value
        for batch in batches:
            odds = np.array([known.bias + known.weight[x].sum() for x in _features(batch.column("text"), known.slot)])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["row", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])).select("row.*", "score")
