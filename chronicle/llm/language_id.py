"""Language identification by unigram models over a fixed public vocabulary of word pieces.

A word can be cut into pieces in many ways.  Each language has its own probability for every piece, and the
probability of a word is the sum over all its segmentations, which a forward pass adds up piece by piece.  A
text belongs to the language under which its words are likeliest together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.llm.pretokens import tokenizer_file
from chronicle.llm.textbytes import Block, RangeHash, blocks

#: Documents of each language that the models are fitted on, at most.
TRAINING_DOCUMENTS = 300
#: Longest piece, and longest part of a word that is segmented at once, in bytes.
PIECE_BYTES, WORD_BYTES = 16, 48
#: Words that are segmented together.
WORDS_AT_ONCE = 1 << 15
UNKNOWN = "und"

_NO_PIECE, _ANY_BYTE = 0, 1  # the first ids; then come the pieces
_START = ord(" ")  # stands for the start of a word
_TABLE_BITS = 20


class Pieces:
    """The vocabulary, with a hash table from the bytes of a piece to its id."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.size = len(pieces) + 2
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        self._hashes = np.zeros(self.size, dtype=np.uint64)
        self._hashes[2:] = RangeHash(np.frombuffer(b"".join(pieces), dtype=np.uint8))(ends - lengths, ends)
        self._tables = np.zeros((2, 1 << _TABLE_BITS), dtype=np.int32)
        for table, slots in zip(self._tables, self._slots(self._hashes)):
            table[slots[2:]] = np.arange(2, self.size)

    @staticmethod
    def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64), (hashes & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The ids of these byte ranges; two tables, as a few pieces share a slot in one of them."""
        first, second = self._slots(hashes)
        ids = self._tables[0][first]
        ids[self._hashes[ids] != hashes] = 0
        missed = np.flatnonzero(ids == 0)
        others = self._tables[1][second[missed]]
        others[self._hashes[others] != hashes[missed]] = 0
        ids[missed] = others
        return ids

    @classmethod
    def read(cls, path: str) -> Pieces:
        """Lower-case pieces of a sentencepiece model, up to the longest length."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = {model.id_to_piece(i).lower().replace("▁", " ").encode() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        return cls(sorted(p for p in found if 0 < len(p) <= PIECE_BYTES and p.strip() and b" " not in p[1:]))


@dataclass
class Lattice:
    """All pieces inside some words: an arc leads from a position to a later one.

    Arcs are sorted into groups that can be followed at once: those of one group end in different places,
    and the groups that lead to where it starts come before it.
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    groups: list[tuple[int, int]]
    positions: int

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> Lattice:
        """The lattice of the words at data[starts:ends]; every word gets a start mark before it."""
        lengths = ends - starts + 1
        last = np.cumsum(lengths)
        first = last - lengths
        within = np.arange(last[-1]) - np.repeat(first, lengths)
        letters = np.where(within == 0, _START, data[np.maximum(0, np.repeat(starts - 1, lengths) + within)]).astype(np.uint8)
        left = np.repeat(last, lengths) - np.arange(last[-1])  # bytes from each position to the end of its word
        hashes, found = RangeHash(letters), []
        for size in range(1, PIECE_BYTES + 1):
            at = np.flatnonzero(left >= size)
            ids = pieces.find(hashes(at, at + size))
            if size == 1:
                ids[ids == _NO_PIECE] = _ANY_BYTE
            real = ids != _NO_PIECE
            found.append((at[real], ids[real], np.full(int(real.sum()), size)))
        start, ids, size = (np.concatenate(column) for column in zip(*found))
        key = ((within[start] + size) * (PIECE_BYTES + 1) + size).astype(np.uint16)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[order])) + 1
        # A position is a place between bytes; each word has one more than it has bytes.
        word = np.repeat(np.arange(len(first)), lengths)[start]
        start = start + word
        bounds = [0, *cuts.tolist(), len(order)]
        return cls(first + np.arange(len(first)), last + np.arange(len(first)), start[order], (start + size)[order], ids[order], list(zip(bounds, bounds[1:])), int(last[-1]) + len(first))

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of all ways from a word's start to each position; one column per language."""
        total = np.zeros((self.positions, chance.shape[1]))
        total[self.first] = 1
        for a, b in self.groups:
            total[self.end[a:b]] += total[self.start[a:b]] * chance[self.piece[a:b]]
        return total

    def backward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of all ways from each position to the word's end."""
        total = np.zeros((self.positions, chance.shape[1]))
        total[self.last] = 1
        for a, b in reversed(self.groups):
            np.add.at(total, self.start[a:b], total[self.end[a:b]] * chance[self.piece[a:b]])
        return total


def _distinct_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner and number of every word, and starts and ends of the distinct ones; very long words fall into parts."""
    starts, ends = block.words
    parts = -(-(ends - starts) // (WORD_BYTES - 1))
    if len(parts) and parts.max() > 1:
        offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + offset * (WORD_BYTES - 1), np.repeat(ends, parts)
        ends = np.minimum(ends, starts + WORD_BYTES - 1)
    numbers, distinct = pd.factorize(block.hashes(starts, ends))
    where = np.zeros(len(distinct), dtype=np.int64)
    where[numbers] = np.arange(len(numbers))
    return block.owner(starts), numbers, starts[where], ends[where]


@dataclass
class LanguageModels:
    """Piece probabilities by language."""

    languages: list[str]
    pieces: Pieces
    chance: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, list[str]], pieces: Pieces, rounds: int = 4) -> LanguageModels:
        """Raise the likelihood of each language's texts by expectation maximisation over all segmentations."""
        chances = []
        for own in texts.values():
            whole = Block(0, np.frombuffer(" ".join(own).lower().encode(), dtype=np.uint8), np.zeros(2, dtype=np.int64))
            whole.offsets[1] = len(whole.data)
            _, numbers, starts, ends = _distinct_words(whole)
            count = np.bincount(numbers, minlength=len(starts))
            lattices = [(Lattice.of(whole.data, starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE], pieces), count[i : i + WORDS_AT_ONCE]) for i in range(0, len(starts), WORDS_AT_ONCE)]
            chance = np.full((pieces.size, 1), 1 / pieces.size)
            for _ in range(rounds):
                expected = np.full(pieces.size, 0.05)
                for lattice, n in lattices:
                    forward, backward = lattice.forward(chance), lattice.backward(chance)
                    share = np.zeros(lattice.positions + 1)
                    np.add.at(share, lattice.first, n / forward[lattice.last, 0])
                    share = np.repeat(share[lattice.first], lattice.last - lattice.first + 1)
                    weight = forward[lattice.start, 0] * chance[lattice.piece, 0] * backward[lattice.end, 0] * share[lattice.start]
                    expected += np.bincount(lattice.piece, weight, minlength=pieces.size)
                chance = np.maximum(expected / expected.sum(), 1e-6)[:, None]
            chances.append(chance)
        return cls(list(texts), pieces, np.hstack(chances) if chances else np.zeros((pieces.size, 0)))

    def log_chances(self, block: Block) -> np.ndarray:
        """Log probability of each text of a lower-case block under each language."""
        total = np.zeros((block.size, len(self.languages)))
        owner, numbers, starts, ends = _distinct_words(block)
        if not len(numbers):
            return total
        by_word = np.zeros((len(starts), len(self.languages)))
        for i in range(0, len(starts), WORDS_AT_ONCE):
            lattice = Lattice.of(block.data, starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE], self.pieces)
            by_word[i : i + WORDS_AT_ONCE] = np.log(lattice.forward(self.chance)[lattice.last])
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner, by_word[numbers, k], minlength=block.size)
        return total


def _predict(models: LanguageModels):
    names = np.array([*models.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.utf8_lower(batch.column("text").fill_null(""))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for block in blocks(texts, 4 << 20):
                known = has_letter[block.first : block.first + block.size] & bool(models.languages)
                best, score = np.full(block.size, len(models.languages)), np.zeros(block.size)
                if models.languages:
                    found = models.log_chances(block)
                    share = np.exp(found - found.max(axis=1, keepdims=True))
                    best = np.where(known, found.argmax(axis=1), best)
                    score = np.where(known, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(block.first, block.size) for c in ("doc_id", "held_out")] + [pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    return run


def identify_languages(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every whole text: doc_id, held_out, lang_pred and score (its posterior, 0 to 1).

    The models learn from ``text`` and ``lang`` of at most ``training_documents`` documents of each language,
    chosen by a hash of their id among those that are not held out.  Held out are the third of the ids whose
    CRC-32, as text, leaves the remainder 1.  A text that is null or has no letter, and any text when nothing
    could be learned, is ``und`` with score 0.  Every input row gives one row, repeated ones too; other columns
    are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    able = documents.where(~held_out & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    chosen = able.select("doc_id", "lang").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= training_documents)
    # A fixed number of rows for each language.
    sample = able.where("text IS NOT NULL").select("doc_id", "lang", "text").join(F.broadcast(chosen.drop("n")), ["doc_id", "lang"])
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "doc_id", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    texts = {lang: own for lang, own in texts.items() if any(t.strip() for t in own)}
    models = LanguageModels.fit(texts, Pieces.read(tokenizer_file("piece_bpe_32k.model", tokenizer_dir)))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    return rows.mapInArrow(_predict(models), "doc_id long, held_out boolean, lang_pred string, score double")
