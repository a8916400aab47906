"""Repeated substrings of a byte string from its Burrows-Wheeler transform.

The common prefixes of neighbouring suffixes are found by increasing length: an interval holds all suffixes
that start with one string, and extending that string backwards by each character that precedes it leads to
further intervals.  Whenever a new interval ends at a place that has no value yet, the neighbours there
share exactly the string extended so far.  The search goes breadth first and stops at a given length; the
places without a value then lie between suffixes that share at least that much.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` values; the text ends before all else."""
    n = len(text)
    padded = np.zeros(n + 8, dtype=np.uint64)
    padded[:n] = text
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):  # nine bits a value
        key = (key << np.uint64(9)) | padded[i : i + n]
    known = 7
    order = np.argsort(key)
    while True:
        ordered = key[order]
        rank = np.zeros(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1]))).astype(np.uint64) + np.uint64(1)
        if known >= depth or not n or rank.max() == n:
            return order
        following = np.zeros(n, dtype=np.uint64)
        following[: max(0, n - known)] = rank[known:]
        key = (rank << np.uint64(32)) | following
        order = np.argsort(key)
        known *= 2


class _Transform:
    """The transform as a wavelet matrix, which counts a character up to any place level by level."""

    def __init__(self, last: np.ndarray) -> None:
        self.symbols, codes = np.unique(last, return_inverse=True)
        bits = max(1, int(len(self.symbols) - 1).bit_length())
        counts = np.bincount(codes, minlength=1 << bits)
        self.start_of = np.concatenate(([0], np.cumsum(counts)[:-1]))  # first suffix that starts with each code
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (codes >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones))).astype(np.int32)
            self.levels.append((before, len(ones) - int(before[-1])))
            codes = np.concatenate((codes[~ones], codes[ones]))
        # Where the run of each code starts after the last level.
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        self.run_of = np.zeros(1 << bits, dtype=np.int64)
        self.run_of[codes[first]] = first

    def extend(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals reached from low:high by each character that precedes some suffix in them."""
        code = np.zeros(len(low), dtype=np.int64)
        for before, zeros in self.levels:
            low1, high1 = before[low], before[high]
            low0, high0 = low - low1, high - high1
            left, right = np.flatnonzero(high0 > low0), np.flatnonzero(high1 > low1)
            low = np.concatenate((low0[left], low1[right] + zeros))
            high = np.concatenate((high0[left], high1[right] + zeros))
            code = np.concatenate((code[left] * 2, code[right] * 2 + 1))
        shift = self.start_of[code] - self.run_of[code]
        return low + shift, high + shift


def repeat_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for each of its places the number of its class.

    Suffixes of one class start with the same ``length`` bytes.  The value 0 must stand between parts of the
    text that matches may not cross.
    """
    n = len(text)
    # A last value below all others closes the text, so that every suffix has its place.
    closed = np.concatenate((text.astype(np.int64) + 1, [0]))
    order = suffix_array(closed, length)
    transform = _Transform(closed[order - 1])
    found = np.zeros(n + 2, dtype=bool)  # places before which a shorter common prefix is known
    found[[0, n + 1]] = True
    low, high = np.array([0]), np.array([n + 1])
    for _ in range(length):
        low, high = transform.extend(low, high)
        new = ~found[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        found[high] = True
        # Different intervals of one step can end at one place only if they are the same.
    return order, np.cumsum(found[:-1]) - 1
