"""Words of Arrow text columns as numpy arrays: spans and 64-bit hashes, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, each taking some 50 bytes of memory; a longer text is handled alone.
SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words split at ASCII white space, and of words of ASCII letters, digits and all non-ASCII characters.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.ones(256, dtype=bool)
LETTERS_DIGITS[:128] = [chr(c).isalnum() for c in range(128)]

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base modulo 2^64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets of the rows' texts in them) of about size bytes each; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class SpanHashes:
    """Hashes of any spans of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span, mixed."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


class Words:
    """The words of some texts: byte spans, the words' offsets by text, and a hash of each lower-cased word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
        inside = is_word[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(offsets) - 1), self.counts)
        self.hashes = SpanHashes(LOWER[data]).of(self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every run of n words that lies in one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        total = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            total = total * _STEP + self.hashes[i:i + count]
        inside = np.flatnonzero(self.rows[:count] == self.rows[n - 1:n - 1 + count])
        return inside, mix(total[inside])


#: Lower case of the characters below 024F that have a single one.
LOWER_CODES = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x250))], dtype=np.uint32)


class Characters:
    """The characters of some texts as lower-cased code points, and the texts' offsets among them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.offsets = starts[offsets]
        low = self.codes < len(LOWER_CODES)
        self.codes = np.where(low, LOWER_CODES[np.where(low, self.codes, 0)], self.codes)

    def grams(self, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash below 2^bits for each run of n characters that lies in one text, and the texts' offsets among the runs."""
        count = max(0, len(self.codes) - n + 1)
        total = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            total = total * _STEP + self.codes[i:i + count]
        sizes = np.maximum(np.diff(self.offsets) - n + 1, 0)
        border = np.zeros(count + 1, dtype=np.int32)
        np.add.at(border, self.offsets[:-1][sizes > 0], 1)
        np.add.at(border, (self.offsets[:-1] + sizes)[sizes > 0], -1)
        inside = np.cumsum(border[:-1]) > 0
        return (mix(total[inside]) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])
