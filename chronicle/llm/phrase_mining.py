"""Collocations: word sequences that stand together far more often than their parts would by chance.

Frequent phrases are found after Toivonen.  A sample of the documents proposes the phrases that should be
frequent.  One pass over all documents then counts these and their negative border, the phrases whose own
parts are all proposed.  If a border phrase turns out to be frequent, longer phrases may have been overlooked;
further passes count those until none is new.  A last pass counts the frequent phrases by their words, so no
count rests on a hash, and all later work is done by Spark on frequent phrases alone.

Proposals reach the tasks as a table of bits, one bit for each phrase hash, of a size with a fixed bound.  When
it fills up, more phrases are counted than need be, but none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.llm.textbytes import Block, blocks, free_memory, mix
from chronicle.session import ensure_checkpoint_dir

LONGEST, LEAST_COUNT, BEST = 5, 100, 2000
#: One document in so many is in the sample, and a phrase needs this share of its expected count there.
SAMPLE_EVERY, SAMPLE_SHARE = 8, 0.3
#: Bits for each proposed phrase, and the greatest size of the table: 2**28 bits are 32 MB.
BITS_EACH, MOST_BITS = 32, 28

_BLOCK_BYTES = 1 << 20
_BUCKET_BYTES = 1 << 12  # of Spark's bitmap functions

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False


@dataclass
class PhraseBits:
    """A set of phrase hashes, of which it may hold a few too many."""

    bits: int
    table: np.ndarray

    def has(self, phrases: np.ndarray) -> np.ndarray:
        at = phrases >> np.uint64(64 - self.bits)
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def with_more(self, phrases: DataFrame) -> PhraseBits:
        """This set and the phrases (a long column ``phrase``), whose bits Spark puts together."""
        place = F.shiftrightunsigned("phrase", 64 - self.bits) + 1
        parts = phrases.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
        table = self.table.copy()
        for row in parts.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("part")).toLocalIterator():
            table[(row.bucket - 1) * _BUCKET_BYTES :][:_BUCKET_BYTES] |= np.frombuffer(row.part, dtype=np.uint8)
        return PhraseBits(self.bits, table)

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseBits:
        bits = min(MOST_BITS, max(15, int(np.ceil(np.log2(BITS_EACH * max(1, phrases.count()))))))
        return cls(bits, np.zeros((1 << bits) // 8, dtype=np.uint8)).with_more(phrases)


class _Phrases:
    """All phrases of a block of texts: hashes by length and first word, each language with hashes of its own."""

    def __init__(self, block: Block, languages: np.ndarray) -> None:
        data = _LOWER[block.data]
        self.block = Block(block.first, data, block.offsets)
        self.starts, self.ends = self.block.runs(_IN_WORD[data])
        self.owner = self.block.owner(self.starts)
        words = mix(self.block.hashes(self.starts, self.ends) ^ languages[self.owner])
        piece = np.concatenate(([0], np.cumsum(_ENDS_PIECE[data])))[self.starts] + self.owner  # grows with both
        self.hashes = [words]
        for size in range(2, LONGEST + 1):
            n = max(0, len(words) - size + 1)
            self.hashes.append(mix(self.hashes[-1][:n] * np.uint64(31) + words[len(words) - n :]))
        # How many words are left in the piece from each word on, up to the longest phrase.
        self.left = np.ones(len(words), dtype=np.int64)
        for size in range(2, LONGEST + 1):
            n = max(0, len(words) - size + 1)
            self.left[:n] += piece[:n] == piece[len(words) - n :]

    def bordering(self, proposed: PhraseBits | None) -> Iterator[np.ndarray]:
        """For each length, the first words of the phrases whose parts are all proposed; of all, if nothing is."""
        known = np.ones(len(self.left), dtype=bool)
        for size, hashes in enumerate(self.hashes, 1):
            fits = self.left >= size
            if size > 1:
                fits[:-1] &= known[:-1] & known[1:]
            at = np.flatnonzero(fits)
            yield at
            if proposed is not None:
                known = np.zeros(len(fits), dtype=bool)
                known[at] = proposed.has(hashes[at])


def _phrases(batch: pa.RecordBatch) -> Iterator[_Phrases]:
    free_memory()
    languages = batch.column("lang_hash").to_numpy().view(np.uint64)
    for block in blocks(batch.column("text"), _BLOCK_BYTES):
        yield _Phrases(block, languages[block.first :])


def _count(proposed: PhraseBits | None, counted: PhraseBits | None):
    """Counts of the phrases whose parts are all proposed, without those that an earlier pass has counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _phrases(batch):
                wanted = own.bordering(proposed)
                if counted is not None:
                    wanted = (np.setdiff1d(at, old, assume_unique=True) for at, old in zip(own.bordering(proposed), own.bordering(counted)))
                phrases, n = np.unique(np.concatenate([hashes[at] for hashes, at in zip(own.hashes, wanted)]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"phrase": phrases.view(np.int64), "n": n})

    return run


def _outside(proposed: PhraseBits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~proposed.has(batch.column("phrase").to_numpy().view(np.uint64))))

    return run


def _spell(frequent: PhraseBits):
    """Language, words and count of the frequent phrases; the number of all words goes with an empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in _phrases(batch):
                data, counts = own.block.data.tobytes(), np.bincount(own.owner, minlength=own.block.size)
                owners, phrases, numbers = [np.arange(own.block.size)], [b""] * own.block.size, [counts]
                for size, hashes in enumerate(own.hashes, 1):
                    at = np.flatnonzero(own.left >= size)
                    at = at[frequent.has(hashes[at])]
                    _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                    at = at[first]
                    owners.append(own.owner[at])
                    numbers.append(n)
                    phrases += [b" ".join(data[a:b].split()) for a, b in zip(own.starts[at].tolist(), own.ends[at + size - 1].tolist())]
                languages = batch.column("lang").take(pa.array(np.concatenate(owners) + own.block.first))
                yield pa.RecordBatch.from_arrays([languages, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(numbers))], names=["lang", "phrase", "n"])

    return run


def frequent_phrases(documents: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of 1 to LONGEST words with at least ``least_count`` occurrences in its language: lang, phrase, n.

    A row with an empty phrase holds the number of all words of each language.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), F.col("text").cast("string").alias("text"))
    sample = texts.where(F.pmod(F.xxhash64(documents.doc_id, documents.text), F.lit(SAMPLE_EVERY)) == 0)

    def frequent(rows: DataFrame, counter, least: float) -> DataFrame:
        return rows.select("lang_hash", "text").mapInArrow(counter, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("phrase").checkpoint()

    proposed = PhraseBits.of(frequent(sample, _count(None, None), max(2, SAMPLE_SHARE * least_count / SAMPLE_EVERY)))
    counted, found = None, []
    while True:
        found.append(frequent(texts, _count(proposed, counted), least_count))
        missed = found[-1].mapInArrow(_outside(proposed), "phrase long").checkpoint()
        if missed.isEmpty():
            break
        counted, proposed = proposed, proposed.with_more(missed)
    everything = found[0]
    for more in found[1:]:  # no more passes than a phrase has words
        everything = everything.unionByName(more)
    spelled = texts.mapInArrow(_spell(PhraseBits.of(everything)), "lang string, phrase string, n long")
    return spelled.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The phrases of 2 to LONGEST words that hold together best, ranked within each language.

    Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line ends; words are separated by
    spaces and tabs, and phrases lie within a piece.  A phrase with ``a`` occurrences, at least ``least_count``, is cut
    in two parts with ``l`` and ``r`` occurrences where floor(1000 * a * n / (l * r)) is lowest, ``n`` being the number of
    all words of the language; equal scores go to the first cut.  Phrases that occur only inside one longer phrase are
    left out.  Returns lang, rank, phrase, a, l, r, n and score for the ``best`` of each language, by score, then
    by ``a``, then by phrase.

    A null text has no words, and a null language is ``und``.  Rows that repeat a document count again.  An empty table
    gives no rows; other columns are ignored.
    """
    counts = frequent_phrases(documents, least_count).checkpoint()
    totals = counts.where("phrase = ''").select("lang", F.col("n").cast("decimal(19,0)").alias("words_in_all"))
    parts = counts.where("phrase <> ''")
    phrases = parts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).withColumn("size", F.size("words")).where("size > 1")

    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size), ' ')").alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(CAST(a AS DECIMAL(19,0)) * 1000 * words_in_all) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a", F.col("words_in_all").cast("long").alias("n"))).alias("cut")).select("lang", "phrase", "cut.*")

    inner = phrases.select("lang", "a", "words", "size", F.explode(F.expr("filter(sequence(1, size - 1), s -> s > 1)")).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("at"))
    inner = inner.groupBy("lang", F.expr("array_join(slice(words, at, length), ' ')").alias("phrase")).agg(F.max("a").alias("inside"))
    own = scored.join(inner, ["lang", "phrase"], "left").where("inside IS NULL OR inside < a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
