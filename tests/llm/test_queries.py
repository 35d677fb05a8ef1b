"""Each corpus job over small tables, against a plain computation of the same result."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from hostwatch.llm import jobs, ngram_join

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, folder) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for i, text in docs.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append(i)
    want = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(docs[i]), i))
        want |= {i: (keep, len(ids), i == keep, _sha(text)) for i in ids}
    assert {r[0]: tuple(r[1:]) for r in jobs.exact_duplicates(spark, folder).collect()} == want


def test_shuffled_shards(spark, folder, docs):
    rows = jobs.shuffled_shards(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(docs)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_benchmark_hits(spark, folder, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(r["text"])
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(r["item_id"]))
    lengths = {len(w) for w in windows}
    want = {}
    for i, text in docs.items():
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for j in range(len(w) - n + 1):
                if found := windows.get(tuple(w[j:j + n])):
                    hit |= set(range(j, j + n))
                    items |= found
        want[i] = (len(w), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit))
    got = {r[0]: tuple(r[1:]) for r in jobs.benchmark_hits(spark, folder).collect()}
    assert got == want
    assert any(x[4] for x in want.values())


def test_token_round_trip(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    want = {}
    for i, e in zip(docs, tokenizer.encode_batch(list(docs.values()), add_special_tokens=False), strict=True):
        want[i] = (len(e.ids), _sha(struct.pack(f"<{len(e.ids)}I", *e.ids)), _sha(tokenizer.decode(e.ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r[1:]) for r in jobs.token_round_trip(spark, folder).collect()} == want


def test_token_sequence(spark, folder, docs):
    tokenizer, start, want = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json")), 0, {}
    for i in sorted(docs):
        ids = [*tokenizer.encode(docs[i], add_special_tokens=False).ids, jobs.END_ID]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in jobs.token_sequence(spark, folder).collect()} == want


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, None), (5, 80, None), (3, 90, 500), (5, 80, 500)])
def test_similar_documents(spark, folder, docs, n, percent, block):
    sets, parent = {}, {i: i for i in docs}
    for i, text in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = frozenset(tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))) if w else frozenset()

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    order = sorted((i for i in docs if sets[i]), key=lambda i: len(sets[i]))
    for k, a in enumerate(order):
        for b in order[k + 1:]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    found = (jobs.similar_documents(spark, folder) if n == 3 and not block else ngram_join.similar_texts(
        spark.read.parquet(f"{folder}/documents.parquet"), n=n, percent=percent, block_shingles=block or ngram_join.BLOCK_SHINGLES))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {i: (len(sets[i]), top(i)) for i in docs}


def test_url_verdicts(spark, folder):
    got = {r["page_id"]: r for r in jobs.url_verdicts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (_lower(m[1]), m[2]) if m else ("", "")
        fits = [x for x in jobs.URL_RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        row = got[r["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and best.host + best.path)
        assert row["verdict"] == (best.verdict if best else "block" if row["strict_terms"] or row["soft_terms"] > 1 else "allow")


def test_toxicity_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for r in rows)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(a == b for a, b in held) / len(held) > 0.95
    found = [b for a, b in held if a]
    assert sum(found) / len(found) > 0.7


def test_page_languages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = jobs.page_languages(spark, folder).collect()
    assert len(rows) == len(urls)
    assert sum(f"/{r['language']}/" in urls[r["page_id"]] for r in rows) / len(rows) > 0.97
