"""Token ids of texts from those of their pieces, each distinct piece encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa

#: Pieces whose ids a task keeps; later pieces are encoded again for each group of texts.
CACHED_PIECES = 400_000
#: Characters of text that are encoded together.
GROUP_CHARS = 1 << 20


class PieceCache:
    """split cuts a text where tokens never cross; encode gives the ids of pieces as little-endian 32-bit integers."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 limit: int = CACHED_PIECES):
        self.split, self.encode, self.limit = split, encode, limit
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        new = list(set().union(*pieces).difference(self.known))
        found = dict(zip(new, self.encode(new), strict=True))
        self.known.update(found)
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for piece in islice(found, max(0, len(found) - max(0, len(self.known) - self.limit)), None):
            del self.known[piece]
        return out


def text_groups(column: pa.Array, chars: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in groups of about chars characters; null is an empty text."""
    first, group, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if group and size + len(text) > chars:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group
