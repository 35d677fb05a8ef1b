"""How a set of filters works together: what each removes alone, after others, and as its fair share.

A document's failures are all that matters, so a part of the corpus is told by the removals of every coalition (subset) of
filters: v(S) counts the documents that fail at least one filter of S. Differences of v give what any step of any order removes.
A filter's share of all removals (its Shapley value) is the solution of a least squares problem over all coalitions, weighted by
the Shapley kernel and constrained to add up to v(all). Its normal equations are solved once, in rational numbers; the solution
is a row of weights for each filter, by which the counts of every part are then multiplied.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.spread import stage

SPACE = r"[\x20\x09-\x0D]+"


def quality_failures(text: Column) -> dict[str, Column]:
    """Four conditions on a text, each true where the text fails: A under 200 words, B under half of the words distinct,
    C over 2 % of the characters capital letters from A to Z, D any of the symbols # $ % & * |."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals.cast("long") > 2 * F.char_length(text).cast("long"), "D": text.rlike(r"[#$%&*|]")}


def with_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failures) of each row; part is its source, and bit i of failures stands for the i-th filter of ABCDE.

    Filter E fails texts that a smaller id has, too. A missing text is an empty one, a missing source an empty name, and a row
    without id comes after all others. The texts are read once; after that, only their digests move.
    """
    failures = quality_failures(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stage(rows.select("doc_id", "part", bits.alias("failures"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-failures")
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"))
    copy = F.when(F.col("same").isNull(), 1 << len(failures)).otherwise(0)
    return (rows.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .select("doc_id", "part", (F.col("failures") + copy).alias("failures")))


def share_weights(n: int) -> list[list[Fraction]]:
    """For each of n players the weights by which the values of all 2^n coalitions add up to its Shapley value."""
    coalitions = range(1 << n)
    kernel = [Fraction(n - 1, comb(n, s) * s * (n - s)) if 0 < (s := c.bit_count()) < n else Fraction(0) for c in coalitions]
    has = [[Fraction(c >> i & 1) for c in coalitions] for i in range(n)]
    # Rows of the normal equations with a multiplier for the constraint, followed by what the coalitions' values add on the right.
    rows = [[sum(w * a * b for w, a, b in zip(kernel, has[i], has[j], strict=True)) for j in range(n)] + [Fraction(1)]
            + [w * a for w, a in zip(kernel, has[i], strict=True)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(c == coalitions[-1]) for c in coalitions])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [row[n + 1:] for row in rows[:n]]


def audit_filters(rows: DataFrame, filters: str, measures: dict[str, Column]) -> DataFrame:
    """Every step of every order of the filters, for each part of rows (part, failures as a sum of bits).

    filters has a letter for each filter, at most six. Returns part, filter_order, step (from 1), kept, removed, redundant (rows
    that fail the filter but went earlier), unique_fails (rows that fail no other filter), shapley (the filter's removals added
    up over all orders), and for each condition in measures the number of removed rows that meet it. No rows give no result.
    """
    n = len(filters)
    counts = rows.groupBy("part", "failures").agg(F.count("*").alias("all"), *[F.count_if(c).alias(k) for k, c in measures.items()])
    removals = lambda name: F.array(*[F.sum(F.when(F.col("failures").bitwiseAND(c) != 0, F.col(name)).otherwise(0)) for c in range(1 << n)])
    parts = counts.groupBy("part").agg(F.sum("all").alias("total"), *[removals(name).alias(name) for name in ("all", *measures)])
    # Times the number of orders, the weights are whole numbers, and so are the sums.
    weights = [[int(w * factorial(n)) for w in row] for row in share_weights(n)]
    shares = [sum((F.col("all")[c] * w for c, w in enumerate(row) if w), F.lit(0)) for row in weights]
    parts = parts.withColumn("shares", F.array(*shares))

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    mask = lambda letters: sum((F.when(letters.contains(x), 1 << i).otherwise(0) for i, x in enumerate(filters)), F.lit(0))
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    steps = steps.withColumns({"own": mask(F.substring("filter_order", F.col("step"), F.lit(1))),
                               "before": mask(F.substring("filter_order", F.lit(1), F.col("step") - 1))})
    after = F.col("before") + F.col("own")
    gone = lambda name: F.get(name, after) - F.get(name, F.col("before"))
    everything = (1 << n) - 1
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("all", after)).alias("kept"), gone("all").alias("removed"),
        (F.get("all", F.col("own")) - gone("all")).alias("redundant"),
        (F.get("all", F.lit(everything)) - F.get("all", everything - F.col("own"))).alias("unique_fails"),
        *[gone(name).alias(name) for name in measures],
        F.get("shares", F.log2(F.col("own")).cast("int")).alias("shapley"))
