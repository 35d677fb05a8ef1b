"""The filter audit against a plain run of every order of the filters."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from hostwatch.llm import filter_audit, jobs


def _fails(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {x for x, fails in (("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                               ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", bool(re.search("[#$%&*|]", text))), ("E", copy)) if fails}


def _plain(docs, good, toxic):
    """Run all orders over rows of (doc_id, part, text)."""
    first = {}
    for i, _, text in docs:
        first[text] = min(i, first.get(text, i))
    rows = [(i, part, _fails(text, i > first[text])) for i, part, text in docs]
    out, shares = {}, Counter()
    for part in {p for _, p, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in rows if p == part]
            for step, x in enumerate(order, 1):
                gone = [i for i, f in left if x in f]
                left = [(i, f) for i, f in left if x not in f]
                shares[part, x] += len(gone)
                failing = [f for _, p, f in rows if p == part and x in f]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(f == {x} for f in failing),
                                          sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _rows(df):
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in df.collect()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_every_order_equals_a_plain_run(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = [(r["doc_id"], r["source"] or "", r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    want = _plain(docs, {r["doc_id"] for r in labels if r["quality"] == 1}, {r["doc_id"] for r in labels if r["toxic"] == 1})
    assert _rows(jobs.filter_interactions(spark, folder)) == want


def test_odd_rows(spark):
    # Made-up texts: missing ones, a missing source and id, repeated rows, a long text, and a column that the audit uses itself.
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, None, "a", 0), (2, "", None, 0), (2, "", None, 0), (None, "x $", "a", 0), (3, "x $", "a", 0), (4, long, "a", 0), (5, long, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failures int")
    found = {tuple(r): n for r, n in Counter(filter_audit.with_failures(docs).collect()).items()}
    assert found == {(1, "a", 1): 1, (2, "", 17): 2, (None, "a", 25): 1, (3, "a", 9): 1, (4, "a", 0): 1, (5, "a", 16): 1}
    none = filter_audit.audit_filters(filter_audit.with_failures(docs.limit(0)), "ABCDE", {"lost": F.lit(True)})
    assert none.count() == 0


def test_shares_of_three_players():
    # A value of 1 for every coalition with the first player and at least one other.
    values = [0, 0, 0, 1, 0, 1, 0, 1]
    assert [sum(w * v for w, v in zip(row, values)) * 6 for row in filter_audit.share_weights(3)] == [4, 1, 1]
