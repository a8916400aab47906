"""Quality rules over documents whose lines are labelled as content or boilerplate.

A linear-chain conditional random field labels the lines of a text together: what a line looks like counts,
and so does the label of the line before.  Viterbi decoding finds the likeliest labels, and the share of
words in content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.textbytes import IS_SPACE, Block, blocks, mix

#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCUMENTS = 2000
#: Share of words in content lines from which a document is kept.
CONTENT_SHARE = 0.5
#: Documents need this many words, and no more than this percentage of them in repeated three-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

CONTENT, BOILERPLATE = 0, 1

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", dtype=np.uint8))
_EXCLAIM = np.isin(np.arange(256), np.frombuffer(b"!", dtype=np.uint8))
_BAR = np.isin(np.arange(256), np.frombuffer(b"|", dtype=np.uint8))
N_FEATURES = 11


def _seen_twice(values: np.ndarray) -> np.ndarray:
    """Flags the values that occur more than once."""
    order = np.argsort(values)
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    flags = np.zeros(len(values), dtype=bool)
    flags[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(values) else False
    return flags


@dataclass
class Lines:
    """Figures of a block's documents, and the lines that hold a word with their features."""

    counts: dict[str, np.ndarray]
    owner: np.ndarray
    words: np.ndarray
    features: np.ndarray


def read_lines(block: Block) -> Lines:
    """Count words, symbols and repetitions per document, and describe every line with a word."""
    data, offsets = block.data, block.offsets
    starts, ends = block.words
    word_owner = block.owner(starts)
    words = np.bincount(word_owner, minlength=block.size)

    hashes = block.hashes(starts, ends)
    seed = mix(np.arange(1, block.size + 1, dtype=np.uint64))  # keeps the windows of different documents apart
    triple = np.zeros(0, dtype=np.uint64)
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) > 2:
        triple = mix(mix(mix(hashes[:-2] ^ seed[word_owner[:-2]]) + hashes[1:-1]) + hashes[2:])
        inside = np.flatnonzero(word_owner[:-2] == word_owner[2:])
        again = inside[_seen_twice(triple[inside])]
        for shift in range(3):
            repeated[again + shift] = True

    line_starts, line_ends = block.runs(data != ord("\n"))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = block.owner(line_starts)
    line_hashes = mix(block.hashes(line_starts, line_ends) ^ seed[line_owner])
    distinct = np.unique(line_hashes, return_index=True)[1]

    def in_lines(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[line_ends] - total[line_starts]

    first, last = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    total_repeated = np.concatenate(([0], np.cumsum(repeated, dtype=np.int64)))
    n = last - first
    is_character = (data & 0xC0) != 0x80
    in_word = is_character & ~IS_SPACE[data]
    characters = np.maximum(1, in_lines(in_word))
    duplicate = _seen_twice(line_hashes)
    features = np.column_stack(
        [
            np.ones(len(n)),
            np.minimum(1, np.log1p(n) / 5),
            np.minimum(2, characters / n / 8),
            in_lines(_SYMBOL[data]) / characters,
            in_lines(_UPPER[data]) / characters,
            in_lines(_DIGIT[data]) / characters,
            np.minimum(1, in_lines(_STOP[data]) / n),
            np.minimum(1, in_lines(_EXCLAIM[data]) / n),
            np.minimum(1, in_lines(_BAR[data]) / n),
            (total_repeated[last] - total_repeated[first]) / n,
            duplicate.astype(float),
        ]
    )
    return Lines(
        {
            "n_words": words,
            "word_chars": block.counts(in_word),
            "n_symbols": block.counts(_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_owner, minlength=block.size) - np.bincount(line_owner[distinct], minlength=block.size),
            "n_repeat_words": np.bincount(word_owner[repeated], minlength=block.size),
        },
        line_owner,
        n,
        features,
    )


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class LineField:
    """Linear-chain conditional random field over two labels: weights by feature and label, and between neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The likeliest labels of every document's lines, by Viterbi's algorithm; lines are in order of owner."""
        gain = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        before, owners = [], owner.tolist()
        a = b = 0.0
        last = None
        for own, (g0, g1) in zip(owners, gain):
            if own != last:
                a, b, last = g0, g1, own
                before.append((0, 0))
                continue
            from0, from1 = a + stay0 >= b + to0, a + to1 >= b + stay1
            a, b = (a + stay0 if from0 else b + to0) + g0, (a + to1 if from1 else b + stay1) + g1
            before.append((0 if from0 else 1, 0 if from1 else 1))
            gain[len(before) - 1] = (a, b)
        labels = [0] * len(owners)
        following = None
        for i in range(len(owners) - 1, -1, -1):
            if owners[i] != following:
                label, following = int(gain[i][1] > gain[i][0]), owners[i]
            labels[i] = label
            label = before[i][label]
        return np.array(labels, dtype=np.int64)

    @classmethod
    def fit(cls, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> LineField:
        """Maximise the likelihood of the labels by gradient steps; lines are in order of owner.

        Boilerplate is rare among the lines, so a penalty much over its share would keep the field from learning it.
        """
        documents, starts, lengths = np.unique(owner, return_index=True, return_counts=True)
        order = np.argsort(-lengths, kind="stable")  # the documents that still have a line at a step come first
        starts, lengths = starts[order], lengths[order]
        alive = [int((lengths > t).sum()) for t in range(lengths.max(initial=0))]
        one_hot = np.eye(2)[labels]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        seen_moves = np.zeros((2, 2))
        np.add.at(seen_moves, (labels[inner], labels[inner + 1]), 1)
        model = cls(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
        momentum = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
        square = [np.zeros_like(model.weights), np.zeros_like(model.moves)]
        for step in range(1, steps + 1):
            gain = features @ model.weights
            forward, backward = gain.copy(), np.zeros_like(gain)
            for t in range(1, len(alive)):
                at = starts[: alive[t]] + t
                forward[at] += _log_sum(forward[at - 1][:, :, None] + model.moves, 1)
            for t in range(len(alive) - 1, 0, -1):
                at = starts[: alive[t]] + t
                backward[at - 1] = _log_sum((gain[at] + backward[at])[:, None, :] + model.moves, 2)
            joint = forward + backward
            share = np.exp(joint - _log_sum(joint, 1)[:, None])
            pair = forward[inner][:, :, None] + model.moves + (gain[inner + 1] + backward[inner + 1])[:, None, :]
            pair = np.exp(pair - _log_sum(joint[inner], 1)[:, None, None])
            gradients = [features.T @ (one_hot - share), seen_moves - pair.sum(axis=0)]
            for k, (value, gradient) in enumerate(zip((model.weights, model.moves), gradients)):
                gradient = gradient / max(1, len(labels)) - penalty * value
                momentum[k] = 0.9 * momentum[k] + 0.1 * gradient
                square[k] = 0.99 * square[k] + 0.01 * gradient**2
                value += 0.2 * (momentum[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return model


def fit_line_field(texts: list[str], good: list[bool]) -> LineField:
    """Fit the field on documents that are only labelled as a whole.

    Lines of good documents are content.  A bad document also has harmless lines, so a first field without
    this knowledge sorts them: its lines are boilerplate where that field agrees, and all are if it never does.
    """
    parts = []
    for block in blocks(pa.array(texts, pa.string())):
        lines = read_lines(block)
        parts.append((lines.features, lines.owner + block.first))
    if not parts or not sum(len(p[0]) for p in parts):
        return LineField(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))
    features, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    bad = ~np.array(good, dtype=bool)[owner]
    first = LineField.fit(features, np.arange(len(owner)), bad.astype(np.int64))
    likely = (features @ (first.weights[:, 1] - first.weights[:, 0])) > 0
    agreed = np.zeros(len(texts), dtype=bool)
    agreed[owner[bad & likely]] = True
    return LineField.fit(features, owner, (bad & (likely | ~agreed[owner])).astype(np.int64))


_COLUMNS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"


def _verdicts(field: LineField, block: Block, content_share: float) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts, whether the base rules fail, whether it is kept, and the share of content, for each document."""
    lines = read_lines(block)
    labels = field.decode(lines.features, lines.owner)
    content = np.bincount(lines.owner, lines.words * (labels == CONTENT), minlength=block.size)
    counts = lines.counts
    share = content / np.maximum(1, counts["n_words"])
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    return counts, failed, ~failed & (share >= content_share), share


def _judge(field: LineField, content_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts, failed, kept, share = _verdicts(field, block, content_share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.size)]
                    + [pa.array(c.astype(np.int64)) for c in counts.values()]
                    + [pa.array(failed), pa.array(kept), pa.array(share)],
                    names=[c.split()[0] for c in _COLUMNS.split(", ")],
                )

    return run


def _select(field: LineField, content_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_verdicts(field, block, content_share)[2] for block in blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(kept))) if kept else batch

    return run


def label_sample(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[list[str], list[bool]]:
    """Texts and verdicts of at most ``most`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``most`` rows
    rows = found.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most).collect()
    return [r.text for r in rows], [r.quality == 1 for r in rows]


def judge_quality(documents: DataFrame, labels: DataFrame, content_share: float = CONTENT_SHARE, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Counts and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    content_share.  base_failed marks texts of under 50 words, and those with over half of their words in
    three-word windows that recur; they are never kept.  The field is fitted on at most ``training_documents``
    rows of ``labels`` (doc_id, quality 1 or 0); without any, every line is content.  A null text counts as an
    empty one.  Every input row gives one row, repeated ones too; other columns are ignored.
    """
    field = fit_line_field(*label_sample(documents, labels, training_documents))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_judge(field, content_share), _COLUMNS)


def good_documents(documents: DataFrame, labels: DataFrame, content_share: float = CONTENT_SHARE, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns; each row is judged by its own text."""
    field = fit_line_field(*label_sample(documents, labels, training_documents))
    return documents.mapInArrow(_select(field, content_share), documents.schema)
