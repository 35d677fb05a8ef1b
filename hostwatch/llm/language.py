"""Language identification by Bayesian fusion of what a text says with what surrounds it.

The likelihood of a text's character n-grams under each language is combined with the language that its markup declares
and with a prior for its host. Host priors come from grouped sums of the text evidence, smoothed along the address: all
pages, its suffix, its domain, the host itself. Each level leans on the one above where it has few pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.spread import check_columns, let, look_up, stage
from hostwatch.llm.words import Characters, text_slices

#: Length of the n-grams, and log2 of the number of their hashes.
LENGTH, HASH_BITS = 3, 16
#: Bytes of text whose likelihoods are added up at once; each takes some 200 bytes of memory.
EVIDENCE_BYTES = 1 << 18
#: Expected number of texts to learn from, and the part of each language's chances that all n-grams share evenly.
TRAINING_ROWS, EVEN_PART = 20_000, 0.05
#: Code of texts that fit no known language.
UNDETERMINED = "und"
#: How often markup declares the right language, and the pages whose weight a prior from the level above has.
MARKUP_TRUST, PRIOR_PAGES = 0.9, 10.0


@dataclass
class LanguageModel:
    """languages, the last being UNDETERMINED, and the log-probability of each n-gram hash under each."""

    languages: list[str]
    log_chance: np.ndarray


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn n-gram frequencies from a sample of at most about training_rows texts with a language.

    Each language has an equal share of the sample: all texts of a rare one, and of a frequent one those with certain hashes.
    Copies count once, so a text that very many rows share weighs no more than others.
    All languages leave the same chance to n-grams that they were not seen with, so none gains by having few texts.
    UNDETERMINED gives every n-gram the same chance: texts that no language explains better belong there. Without any
    labelled text it is the only language.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest")).where("lang is not null")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("digest").alias("texts"))
    each = training_rows / max(sizes.count(), 1)
    shares = sizes.select("lang", F.least(F.lit(1.0), each / F.col("texts")).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where(F.pmod("digest", F.lit(1 << 30)) < F.col("share") * (1 << 30))
    sample = sample.groupBy("lang", "digest").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, data, offsets in text_slices(batch.column("text")):
                hashes, cuts = Characters(data, offsets).grams(LENGTH, HASH_BITS)
                for i in range(len(cuts) - 1):
                    own = counts.setdefault(langs[first + i], np.zeros(1 << HASH_BITS, np.int64))
                    np.add.at(own, hashes[cuts[i]:cuts[i + 1]], 1)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    seen = np.zeros((len(languages) + 1, 1 << HASH_BITS))
    seen[np.searchsorted(languages, counts["lang"]), counts["gram"]] = counts["n"]
    seen[-1] = 1
    chance = (1 - EVEN_PART) * seen / seen.sum(axis=1, keepdims=True) + EVEN_PART / (1 << HASH_BITS)
    return LanguageModel([*languages, UNDETERMINED], np.log(chance))


def text_evidence(rows: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replace the text by evidence: its log-likelihood under each language. Neighbouring n-grams overlap, so each counts a
    LENGTH-th. A text without n-grams has the same likelihood everywhere."""
    spread = rows.sparkSession.sparkContext.broadcast(model.log_chance)
    packed = rows.select(F.struct(*[c for c in rows.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_chance = spread.value
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), EVIDENCE_BYTES):
                hashes, cuts = Characters(data, offsets).grams(LENGTH, HASH_BITS)
                sums = np.concatenate([np.zeros((len(log_chance), 1)), np.cumsum(log_chance[:, hashes], axis=1)], axis=1)
                found = (sums[:, cuts[1:]] - sums[:, cuts[:-1]]).T / LENGTH
                values = pa.array(found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(found)), pa.ListArray.from_arrays(
                        pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(log_chance)), values)], ["row", "evidence"])

    out = T.StructType([packed.schema["row"], T.StructField("evidence", T.ArrayType(T.DoubleType()))])
    return packed.mapInArrow(run, out).select("row.*", "evidence")


def _posterior(log_weights: Column) -> Column:
    """Weights that add up to 1 from their logarithms."""
    weights = let(log_weights, lambda x: let(F.array_max(x), lambda top: F.transform(x, lambda w: F.exp(w - top))))
    return let(weights, lambda x: let(F.aggregate(x, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(x, lambda w: w / total)))


def identify(rows: DataFrame, model: LanguageModel, columns: list[str], text: Column, declared: Column,
             host: Column) -> DataFrame:
    """The given columns of each row with language and its probability.

    declared is a language code or null; only codes of the model count. host is an address such as ``www.example.de``; null
    or empty hosts share one prior. A row's own text is left out of the priors that it gets. Null and empty texts are judged
    by markup and host alone. Every row is returned, repeated ones too. A given column that is named like a result is an error.
    """
    check_columns(columns, ["language", "probability"])
    n = len(model.languages)
    labels = F.split(F.lower(F.coalesce(host, F.lit(""))), r"\.")
    found = rows.select(F.struct(*columns).alias("kept"), text.alias("text"), F.lower(declared).alias("declared"), F.struct(
        F.element_at(labels, -1).alias("suffix"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.array_join(labels, ".").alias("host")).alias("address"))
    found = text_evidence(found, model).select("kept", "declared", "evidence", "address.*", F.spark_partition_id().alias("part"))
    found = stage(found.withColumn("own", _posterior(F.col("evidence"))), "language-evidence")

    sums = [F.sum(F.col("own")[i]) for i in range(n)]
    levels = found.groupBy("suffix", "domain", "host").agg(F.array(*sums).alias("host_n"))
    total = lambda name: F.array(*[F.sum(F.col("host_n")[i]) for i in range(n)]).alias(name)
    for name in ("suffix", "domain"):
        levels = levels.join(levels.groupBy(name).agg(total(name + "_n")), name)
    everything = found.agg(F.array(*sums)).first()[0] or [0.0] * n
    placed = look_up(found, levels, ["suffix", "domain", "host"], "part")

    # From all pages to the host itself, each level's counts (without the row's own text) lean on the prior above.
    prior = F.array(*[F.lit(1.0 / n)] * n)
    for counts in (F.array(*map(F.lit, everything)), F.col("suffix_n"), F.col("domain_n"), F.col("host_n")):
        others = F.zip_with(counts, "own", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        prior = let(F.struct(others.alias("others"), prior.alias("above")), lambda x: let(
            F.aggregate(x["others"], F.lit(0.0), lambda a, b: a + b), lambda total: F.zip_with(
                x["others"], x["above"], lambda a, p: (a + PRIOR_PAGES * p) / (total + PRIOR_PAGES))))
    known = F.array(*map(F.lit, model.languages[:-1])).cast("array<string>")
    markup = F.transform(F.array(*map(F.lit, model.languages)), lambda x: F.when(
        ~F.coalesce(F.array_contains(known, F.col("declared")), F.lit(False)), 0.0).when(
        x == F.col("declared"), float(np.log(MARKUP_TRUST))).otherwise(float(np.log((1 - MARKUP_TRUST) / max(n - 1, 1)))))
    weights = F.zip_with(F.zip_with("evidence", markup, lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    names = F.array(*map(F.lit, model.languages))
    best = let(_posterior(weights), lambda x: let(F.array_max(x), lambda top: F.struct(
        names[(F.array_position(x, top) - 1).cast("int")].alias("language"), top.alias("probability"))))
    return placed.select("kept", best.alias("best")).select("kept.*", "best.*")


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(bare, r"&[#\w]{1,10};", " "), r"\s+", " "))


def markup_language(html: Column) -> Column:
    """The main language code of the html element, or null."""
    code = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    return F.nullif(F.lower(code), F.lit(""))
