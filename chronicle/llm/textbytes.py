"""Whole texts as byte arrays: blocks of documents, their words, and hashes of any byte range.

Texts arrive as Arrow string columns.  A block is a run of documents whose bytes lie in one array, so
that words, lines and windows of many documents are found with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: White space as the word pattern ``[^\x20\x09-\x0D]+`` has it.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 .. n-1 of base modulo 2**64; kept for later blocks up to a few MB."""
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 1 << 22:
            _powers[base] = known
    return known[:n]


def free_memory() -> None:
    """Give back the Arrow memory that is no longer used: Python workers stay, and later stages need it."""
    pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHash:
    """64-bit hashes of byte ranges: equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        self._prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=self._prefix[1:])
        self._unshift = _power(_BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._unshift[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all ranges of one size, by start."""
        n = len(self._prefix) - size
        return mix((self._prefix[size:] - self._prefix[:n]) * self._unshift[:n])


@dataclass
class Block:
    """Documents ``first`` .. of a batch: document i has the bytes offsets[i]:offsets[i+1] of data."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def hashes(self) -> RangeHash:
        return RangeHash(self.data)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The document of each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each document are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.offsets])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words of all documents, in order."""
        return self.runs(~IS_SPACE[self.data])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal flagged runs; runs end with their document."""
        if not len(inside):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = self.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(inside))]
        starts[cut] = inside[cut]
        ends[cut - 1] = inside[cut - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def blocks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; a longer text is a block of its own.

    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        last = min(last, len(texts))
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last
