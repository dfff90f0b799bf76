"""Words of whole texts as NumPy arrays, shared by the operators that count or compare words.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Words are found and hashed in blocks of joined texts, so a batch costs a few
array operations and not a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[32, 9, 10, 11, 12, 13]] = False

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(_BASE)
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_STEP, _BACK)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """The words of the texts ``first`` to ``last`` (exclusive) of a batch, in reading order."""

    first: int
    last: int
    data: bytes
    doc: np.ndarray  # index of the word's text, from 0 at ``first``
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Words, or the sum of their weights, of each text."""
        return np.bincount(self.doc, weights, minlength=self.last - self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``size`` words within one text."""
        n = len(self.doc) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * _STEP + self.hash[i:i + n]
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        return at, mix(total[at])


def find_words(texts: Sequence[str | None] | pd.Series, lower: bool = False,
               block_bytes: int = 1 << 21) -> Iterator[Words]:
    """The words of a batch of texts, in blocks of whole texts. A null text has none.

    ``lower`` folds A-Z to a-z. Equal words have equal hashes in every task and run.
    """
    first, size, parts = 0, 0, []
    for i, text in enumerate(texts):
        part = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if parts and size + len(part) > block_bytes:
            yield _block(first, parts, lower)
            first, size, parts = i, 0, []
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield _block(first, parts, lower)


def _block(first: int, parts: list[bytes], lower: bool) -> Words:
    data = b"\n".join(parts)
    data = data.lower() if lower else data
    chars = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[chars], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    up, down = _power_tables(len(chars) + 1)
    total = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:len(chars)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    begins = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    doc = np.searchsorted(begins, start, "right") - 1
    return Words(first, first + len(parts), data, doc, start, end, hashes)
