"""Periodic runs of words, such as a passage that a broken crawler or model repeats again and again.

A suffix automaton holds the strings of a text by where they end, and its suffix links form a tree.  Words are
appended one at a time: the path from the state of the text so far to the root is then recoloured with the new
end.  A link-cut tree keeps every stretch of one colour as one path, so each stretch that the walk meets tells
the longest string that ends here and ended last at an earlier place.  If the two ends lie closer than the
string is long, the words between are a square, and the longest string makes it a whole run.

Only stretches of text whose short strings all recur can hold a run, so the automaton is built for these alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.textbytes import Block, blocks, mix

#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS, LEAST_TIMES = 24, 3

_RUNS = "runs array<struct<start: long, length: long, period: long>>"


class SuffixStates:
    """The suffix automaton of a sequence: longest string and suffix link of each state; state 0 is the root."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.prefixes = [0], [0], []
        following: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            new = len(self.length)
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            following.append({})
            at = last
            while word not in following[at]:
                following[at][word] = new
                if not at:
                    break
                at = self.link[at]
            else:
                known = following[at][word]
                if self.length[known] == self.length[at] + 1:
                    self.link[new] = known
                else:
                    self.link[new] = self._split(following, at, word, known)
            self.prefixes.append(new)
            last = new

    def _split(self, following: list[dict[int, int]], at: int, word: int, known: int) -> int:
        """A state of its own for the strings of ``known`` that now end at one more place."""
        part = len(self.length)
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        following.append(following[known].copy())
        self.link[known] = part
        while following[at].get(word) == known:
            following[at][word] = part
            if not at:
                break
            at = self.link[at]
        return part


class ColouredPaths:
    """A link-cut tree over suffix links, in which every preferred path has one colour.

    Each path is a splay tree by depth.  Its top node holds the colour, and ``up`` leads from there to the
    node above the path.  Node 0 stands for none.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = list(link)
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.colour = [-1] * len(link)

    def _rotate(self, node: int, parent: int) -> None:
        up, left, right = self.up, self.left, self.right
        above = up[parent]
        if left[parent] == node:
            inner = left[parent] = right[node]
            right[node] = parent
        else:
            inner = right[parent] = left[node]
            left[node] = parent
        if inner:
            up[inner] = parent
        if left[above] == parent:
            left[above] = node
        elif right[above] == parent:
            right[above] = node
        up[parent], up[node] = node, above

    def _raise(self, node: int) -> None:
        """Make the node the top of its splay tree."""
        up, left, right = self.up, self.left, self.right
        while True:
            parent = up[node]
            if not parent or (left[parent] != node and right[parent] != node):
                return
            above = up[parent]
            if above and (left[above] == parent or right[above] == parent):
                same_side = (left[above] == parent) == (left[parent] == node)
                self._rotate(*((parent, above) if same_side else (node, parent)))
                self._rotate(node, up[node])
            else:
                self.colour[node] = self.colour[parent]
                self._rotate(node, parent)
                return
            if not up[node] or (left[up[node]] != node and right[up[node]] != node):
                self.colour[node] = self.colour[above]

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from the root to the node a new colour; yields the deepest node of each old stretch, with its colour."""
        start, below = node, 0
        while node:
            self._raise(node)
            old = self.colour[node]
            if old >= 0:
                yield node, old
            cut_off = self.right[node]
            self.colour[cut_off] = old
            self.right[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour
        self._raise(start)


def find_runs(words: list[int], least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and then period."""
    states = SuffixStates(words)
    paths = ColouredPaths(states.link)
    found = []
    for end, state in enumerate(states.prefixes):
        for node, before in paths.recolour(state, end):
            period = end - before
            length = states.length[node] + period
            if length >= least_words and length >= least_times * period:
                if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                    found.append((end + 1 - length, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, and first word, end and document of the stretches in which all strings of ``size`` words recur.

    A run of three or more periods and at least three times ``size`` words lies inside one stretch: each of its
    strings has an equal one a period before or after it.
    """
    starts, ends = block.words
    words, owner = block.hashes(starts, ends), block.owner(starts)
    n = len(words) - size + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return words, none, none, none
    strings = owner[:n].astype(np.uint64)
    for i in range(size):
        strings = mix(strings * np.uint64(31) + words[i : i + n])
    whole = np.flatnonzero(owner[:n] == owner[size - 1 :])
    order = whole[np.argsort(strings[whole], kind="stable")]
    same = strings[order[1:]] == strings[order[:-1]]
    recurring = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[recurring] += 1
    change[recurring + size] -= 1
    inside = np.cumsum(change[:-1]) > 0
    new = np.diff(owner, prepend=-1) != 0
    first = np.flatnonzero(inside & (new | ~np.append(False, inside[:-1])))
    last = np.flatnonzero(inside & (np.append(new[1:], True) | ~np.append(inside[1:], False)))
    return words, first, last + 1, owner[first]


def _collapse(least_words: int, least_times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            collapsed = []
            for block in blocks(batch.column("text")):
                words, first, end, owner = _stretches(block, least_words // 3)
                head = np.searchsorted(block.owner(block.words[0]), np.arange(block.size))
                for a, b, doc in zip(first.tolist(), end.tolist(), owner.tolist()):
                    if b - a >= least_words:
                        ids = np.unique(words[a:b], return_inverse=True)[1].tolist()
                        at = a - int(head[doc])
                        runs[block.first + doc] += [(at + start, length, period) for start, length, period in find_runs(ids, least_words, least_times)]
                data = block.data.tobytes()
                for doc in range(block.size):
                    kept = data[block.offsets[doc] : block.offsets[doc + 1]].split()  # bytes split at the same white space
                    for start, end in reversed(_repeats(runs[block.first + doc])):
                        del kept[start:end]
                    collapsed.append(b" ".join(kept))
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    return run


def _repeats(runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """What the runs hold after their first periods, as separate ranges in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def collapse_word_runs(documents: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats: doc_id, runs and collapsed.

    Words are separated by ASCII white space.  A run is a stretch of words in which words one period apart are
    equal, for the smallest such period; it has at least ``least_words`` words and ``least_times`` (3 or more)
    periods, and can't be extended.  ``runs`` holds start (word number from 0), length and period, in words, by
    start and then period.  ``collapsed`` has the words outside the repeats, joined by one space: of each run only
    the first period stays, unless another run repeats it.

    Every input row gives one row.  A null text counts as an empty one.  Other columns are ignored.
    """
    if least_times < 3 or least_words < 3:
        raise ValueError("runs have at least three periods and three words")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_collapse(least_words, least_times), f"doc_id long, {_RUNS}, collapsed string")


def word_run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length/period, then the smallest start and period: start, length,
    period and exponent_milli = floor(1000 * length / period), all null without a run.  ``runs_sha256`` covers a
    line ``start,length,period`` for every run, ``collapsed_sha256`` the text without repeats.
    """
    more_often = (
        "array_sort(runs, (a, b) -> CASE WHEN a.length * b.period > b.length * a.period THEN -1"
        " WHEN a.length * b.period < b.length * a.period THEN 1"
        " WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)"
        " ELSE CAST(SIGN(a.period - b.period) AS INT) END)"
    )
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    found = collapse_word_runs(documents).withColumn("top", F.get(F.expr(more_often), F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
