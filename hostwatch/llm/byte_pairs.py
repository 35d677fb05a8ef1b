"""Byte-pair encoding by speculation: propose tokens greedily, verify every adjacent pair, merge exactly only on failure.

A sequence of tokens is the encoding of a word exactly if no two neighbours would have merged across their border while
they were built. That is checked for all new words of a group of texts at once with numpy. Each distinct word is encoded
once per group, and frequent ones once per worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from hostwatch.llm.piece_cache import PieceCache, text_groups
from hostwatch.llm.spread import check_columns
from hostwatch.llm.words import SpanHashes

#: How byte-level vocabularies split text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NEVER = np.int64(1) << 40
#: Pieces whose ids a Python worker keeps, some 100 MB less than the default of the cache; workers live on after their task.
KEPT_PIECES = 100_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary: encodes texts and decodes ids."""

    def __init__(self, description: str):
        model = json.loads(description)
        byte_of = byte_characters()
        spell = lambda token: bytes(byte_of[c] for c in token)
        self.id_of = {spell(token): i for token, i in model["model"]["vocab"].items()
                      if all(c in byte_of for c in token)}
        self.special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        for content in self.special:
            self.id_of.pop(content.encode(), None)
        size = max([*self.id_of.values(), *self.special.values()]) + 1
        self.spelling = [b""] * size
        for token, i in self.id_of.items():
            self.spelling[i] = token
        for content, i in self.special.items():
            self.spelling[i] = content.encode()

        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.born = np.full(size, -1, np.int64)
        merges: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = (self.id_of[spell(x)] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = self.id_of[self.spelling[a] + self.spelling[b]]
            merges.setdefault(a << 32 | b, (rank, whole))
            if self.born[whole] < 0:
                self.left[whole], self.right[whole], self.born[whole] = a, b, rank
        self.pair_keys = np.array([*sorted(merges), _NEVER << 20], np.int64)
        self.pair_ranks, self.merged = np.array([*(merges[k] for k in sorted(merges)), (_NEVER, 0)], np.int64).T.copy()

        # A token can be proposed if encoding its own bytes gives it: its halves merge before anything across their border.
        sound = self.compatible(self.left, self.right, 2 * self.born) | (self.born < 0)
        for i in np.argsort(self.born, kind="stable"):
            if self.born[i] >= 0:
                sound[i] &= sound[self.left[i]] & sound[self.right[i]]
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)], np.int64)
        proposed = [(token, i) for token, i in self.id_of.items() if sound[i] and len(token) > 1]
        ends = np.cumsum([len(token) for token, _ in proposed])
        hashes = SpanHashes(np.frombuffer(b"".join(token for token, _ in proposed), np.uint8)).of(
            np.append(0, ends[:-1]), ends)
        order = np.argsort(hashes)
        self.token_hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.token_ids = np.array([i for _, i in proposed] + [0], np.int64)[np.append(order, len(order))]
        self.longest = np.zeros(1 << 16, np.int64)
        for token, _ in proposed:
            start = token[0] << 8 | token[1]
            self.longest[start] = max(self.longest[start], len(token))
        self.words = regex.compile(WORDS)
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.agreed, self.disputed = set(map(chr, range(256))), set()
        self.unsafe = regex.compile(r"\s (?:\s|\Z)")
        self.cut = regex.compile("|".join(f"({regex.escape(x)})" for x in self.special)) if self.special else None
        self.cache = PieceCache(self.pieces, self.encode_pieces, KEPT_PIECES)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b, side by side, stay apart until the given time (twice a merge's rank; default: for ever).

        Undoes their merges from the latest to the earliest. Whenever the two tokens at the border could merge with each
        other before the merge that was undone last, they would have. Merges of one rank happen from left to right.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), _NEVER * 4) if limit is None else limit.copy()
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y, until = a[open_], b[open_], limit[open_]
            key = x << 32 | y
            at = np.searchsorted(self.pair_keys, key)
            crossing = np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER * 4) * 2
            early = crossing < until
            apart[open_[early]] = False
            on_right = self.born[y] >= self.born[x]
            limit[open_] = np.where(on_right, 2 * self.born[y] + 1, 2 * self.born[x])
            a[open_], b[open_] = np.where(on_right, x, self.right[x]), np.where(on_right, self.left[y], y)
            open_ = open_[~early & (np.maximum(self.born[x], self.born[y]) >= 0)]
        return apart

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of all words by greedy longest match: at each byte the token that starts there, or -1."""
        hashes, tokens = SpanHashes(data), np.full(len(data), -1, np.int64)
        pair = data.astype(np.int64) << 8 | np.append(data[1:], 0)
        at, end = starts[starts < ends], ends[starts < ends]
        while len(at):
            limit, size = np.minimum(self.longest[pair[at]], end - at), np.ones(len(at), np.int64)
            tokens[at] = self.byte_ids[data[at]]
            open_ = np.flatnonzero(limit > 1)
            for length in range(int(limit.max()), 1, -1):
                fits = open_[limit[open_] >= length]
                if len(fits):
                    spelled = hashes.of(at[fits], at[fits] + length)
                    place = np.searchsorted(self.token_hashes, spelled)
                    known = self.token_hashes[place] == spelled
                    tokens[at[fits[known]]], size[fits[known]] = self.token_ids[place[known]], length
                    limit[fits[known]] = 0
            at = at + size
            at, end = at[at < end], end[at < end]
        return tokens

    def merge(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encodings of words given as single-byte tokens: in each, the earliest merge first, from left to right."""
        done_tokens, done_owners = [], []
        while len(tokens):
            key = tokens[:-1] << 32 | tokens[1:]
            at = np.searchsorted(self.pair_keys, key)
            rank = np.append(np.where((self.pair_keys[at] == key) & (owner[1:] == owner[:-1]), self.pair_ranks[at], _NEVER), _NEVER)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(tokens)))
            earliest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = earliest == _NEVER
            done_tokens.append(tokens[done])
            done_owners.append(owner[done])
            chosen = (rank == earliest) & ~done
            # In a row of one repeated token, every second place merges.
            index = np.arange(len(tokens))
            run = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), index, 0))
            chosen &= (index - run) % 2 == 0
            place = np.flatnonzero(chosen)
            tokens = tokens.copy()
            tokens[place] = self.merged[np.searchsorted(self.pair_keys, key[place])]
            kept = ~done
            kept[place + 1] = False
            tokens, owner = tokens[kept], owner[kept]
        tokens, owner = np.concatenate([*done_tokens, tokens]), np.concatenate([*done_owners, owner])
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Speculate and verify: exact encodings of words, as little-endian 32-bit integers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        data, byte_owner = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), sizes)
        tokens = self.propose(data, ends - sizes, ends)
        owner, tokens = byte_owner[tokens >= 0], tokens[tokens >= 0]
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        apart = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = np.zeros(len(words), bool)
        failed[owner[inside[~apart[place]]]] = True
        again = failed[byte_owner]
        exact, exact_owner = self.merge(self.byte_ids[data[again]], byte_owner[again])
        right = ~failed[owner]
        tokens, owner = np.concatenate([tokens[right], exact]), np.concatenate([owner[right], exact_owner])
        order = np.argsort(owner, kind="stable")
        blob, cuts = tokens[order].astype("<u4").tobytes(), (4 * np.searchsorted(owner[order], np.arange(len(words) + 1))).tolist()
        return [blob[a:b] for a, b in zip(cuts, cuts[1:])]

    def library_words(self, text: str) -> list[str]:
        """The words of a text as the tokenizers library splits it."""
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def is_disputed(self, text: str) -> bool:
        """Whether a text has characters that the library sorts otherwise than the pattern does, as its Unicode tables are of another
        year. Each character is tried once, next to a letter, a digit and a sign."""
        with suppress(UnicodeEncodeError):
            text.encode("latin-1")  # the quickest test for the first 256 characters, on which all tables agree
            return False
        for c in set(text) - self.agreed - self.disputed:
            same = all(self.words.findall(x + c) == self.library_words(x + c) for x in "a1!")
            (self.agreed if same else self.disputed).add(c)
        return bool(self.disputed) and not self.disputed.isdisjoint(text)

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded alone: cut at special tokens and before most single blanks."""
        if self.cut and self.cut.search(text):
            return [p for part in self.cut.split(text) if part for p in ([part] if part in self.special else self.pieces(part))]
        if self.is_disputed(text):
            return self.library_words(text)
        if self.unsafe.search(text):
            return self.words.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + x for x in others]]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        # Pieces with disputed characters are words already.
        split = [[] if p in self.special else [p] if self.is_disputed(p) else self.words.findall(p) for p in pieces]
        distinct = list(set().union(*split))
        ids = dict(zip(distinct, self.encode_words([w.encode() for w in distinct]), strict=True))
        return [np.array([self.special[p]], "<u4").tobytes() if p in self.special else b"".join(map(ids.__getitem__, s))
                for p, s in zip(pieces, split, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return self.cache.ids(texts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _vocabulary(description: str) -> BytePairs:
    """One vocabulary for each Python worker, with its cache of pieces."""
    return BytePairs(description)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file (a few MB) in any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode_and_decode(docs: DataFrame, vocabulary: str, columns: list[str], text_col: str = "text", decode: bool = True) -> DataFrame:
    """Per document: the given columns, token_ids (little-endian unsigned 32-bit integers) and, with ``decode``, decoded (their text).

    vocabulary is the text of a byte-level BPE file. Its special tokens are recognised in texts. Null and empty texts have
    no ids and decode to an empty text. Every row is encoded alone, so repeated rows and ties need no rule. A given column that is
    named like a result is an error.
    """
    names = ["token_ids", "decoded"][:1 + decode]
    check_columns(columns, names)
    spread = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(spread.value)
        for batch in batches:
            for first, texts in text_groups(batch.column("text")):
                ids = pairs.encode(texts)
                results = [pa.array(ids, pa.binary()), *([pa.array([pairs.decode(x) for x in ids], pa.string())] if decode else [])]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(first, len(texts)), *results], ["row", *names])

    kinds = [T.BinaryType(), T.StringType()]
    out = T.StructType([rows.schema["row"], *[T.StructField(name, kind) for name, kind in zip(names, kinds)]])
    return rows.mapInArrow(run, out).select("row.*", *names)
