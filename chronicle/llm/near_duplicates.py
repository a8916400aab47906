"""Near-duplicate documents by weighted MinHash.

A text is the set of its five-word shingles, weighted by how often each occurs in it and how rare it is in
the corpus.  Improved consistent weighted sampling draws shingles so that two texts draw the same one with
the probability of their weighted Jaccard similarity.  Texts that agree in a whole band of draws are
candidates, and the similarity of their full shingle sets decides.

Equal texts are one from the start.  Within a band's bucket, each text is compared with the bucket's most
typical one and with its neighbour, not with all others, and so are the classes that stay apart, as long as
this links many.  The most typical text is the one with the least rare shingles: edits make rare ones, so among
the copies of one text it has the fewest edits and is similar to most others.  That settles most texts.  Where a bucket still holds several classes, the remaining links are
found exactly: two similar texts share one of their rarest shingles, and only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronicle.llm.components import connected_components
from chronicle.llm.textbytes import Block, blocks, free_memory, mix
from chronicle.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At a similarity of 0.8 two texts miss each other in all bands once in 500 times.
BANDS, BAND_ROWS = 12, 4
#: Counters of the corpus-wide document frequencies; shingles share them by hash.
COUNTERS, COUNTER_CHUNK = 1 << 20, 1 << 12
#: How much more the rarest shingle weighs than one that all documents have.  It is small because a large
#: family of near copies makes its common text frequent, and its members' own edits would outweigh it.
RARITY_WEIGHT = 0.2

#: Share of the compared neighbours that must be similar for another turn; below it the exact search does the rest.
WORTHWHILE = 0.1
#: Texts that one stream compares with the same partner.
STREAM_TEXTS = 1000

_HASH_BITS = 44
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_LEVELS, _LEVELS_PER_DOUBLING = 32, 8
_RAREST = "shingle long, node long, component long, size double, rest double, leads boolean"
#: Keeps sums of weights that are equal but for rounding from missing a bound.
_ROUNDING = 1 - 1e-9


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, 44-bit hash and count of the distinct shingles, sorted; a text of fewer words is one shingle."""
    starts, ends = block.words
    owner = block.owner(starts)
    words = block.hashes(starts, ends)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.diff(first, append=len(owner))
    # A window starts at each word that has enough others after it, and at the first word of a short text.
    left = np.repeat(first + count, count) - np.arange(len(owner))
    at = np.flatnonzero((left >= SHINGLE_WORDS) | ((np.repeat(count, count) < SHINGLE_WORDS) & (left == np.repeat(count, count))))
    size = np.minimum(left[at], SHINGLE_WORDS)
    found = size.astype(np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = size > i
        found[inside] = mix(found[inside] * np.uint64(31) + words[at[inside] + i])
    keys = np.sort((owner[at].astype(np.uint64) << np.uint64(_HASH_BITS)) | (found & _HASH_MASK))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return (keys[new] >> np.uint64(_HASH_BITS)).astype(np.int64), keys[new] & _HASH_MASK, np.diff(new, append=len(keys))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch.column("text")):
            total += np.bincount((shingles(block)[1] & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
    used = [i for i in range(0, COUNTERS, COUNTER_CHUNK) if total[i : i + COUNTER_CHUNK].any()]
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(used, pa.int64()), "counts": pa.array([total[i : i + COUNTER_CHUNK].astype("<u4").tobytes() for i in used], pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_py(), dtype="<u4").astype(np.int64)
    yield pa.RecordBatch.from_pydict({"chunk": pa.array(total.keys(), pa.int64()), "counts": pa.array([t.astype("<i8").tobytes() for t in total.values()], pa.binary())})


def shingle_rarity(documents: DataFrame) -> np.ndarray:
    """For each counter the share of RARITY_WEIGHT that its shingles get, from all documents; 0 to 255."""
    schema = "chunk long, counts binary"
    sums = documents.select("text").mapInArrow(_count_documents, schema).repartition("chunk").mapInArrow(_add_up, schema)
    counts = np.zeros(COUNTERS)
    for row in sums.toLocalIterator():  # COUNTERS numbers in all, whatever the size of the corpus
        counts[row.chunk : row.chunk + COUNTER_CHUNK] = np.frombuffer(row.counts, dtype="<i8")
    top = np.log(max(2.0, counts.max()))
    return np.round(255 * (1 - np.log(np.maximum(1, counts)) / top)).astype(np.uint8)


def weight_levels(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The TF-IDF weights of shingles, on a scale of equal ratios."""
    rare = rarity[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)] / 255
    weight = (1 + np.log(counts)) * (1 + RARITY_WEIGHT * rare)
    return np.minimum(_LEVELS - 1, np.round(_LEVELS_PER_DOUBLING * np.log2(weight))).astype(np.int64)


# Both r and c follow the gamma distribution of shape 2, whose tail beyond x is exp(log1p(x) - x).  Near 0, x grows
# with the square root of either -log(tail) or 1 - tail, so tables hold the ratio of the two.
_X = np.linspace(0, 8, 1 << 14)[1:] ** 2
_TAIL, _BODY = np.sqrt(_X - np.log1p(_X)), np.sqrt(-np.expm1(np.log1p(_X) - _X))
_R_STEP, _C_STEP = 8 / (1 << 14), 1 / (1 << 14)
_R, _C = (np.interp((np.arange((1 << 14) + 1) + 0.5) * step, of, _X / of) for step, of in ((_R_STEP, _TAIL), (_C_STEP, _BODY)))


def _samples(own: np.ndarray, log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Improved consistent weighted sampling: the value to minimise and the step t of shingles with random bits ``own``."""
    tail = np.sqrt(-np.log(((own & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5) / 2**32))
    body = np.sqrt(((own >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32)
    r, c = tail * _R[(tail / _R_STEP).astype(np.int64)], body * _C[(body / _C_STEP).astype(np.int64)]
    beta = (mix(own) >> np.uint64(11)).astype(np.float64) / 2**53
    t = np.floor(log_weights / r + beta)
    return np.log(c) - r * (t - beta + 1), t


def _cutoffs() -> np.ndarray:
    """By level of weight and the 8 upper bits of r: the greatest 32 bits of c that can give a value within reach.

    The value is at least log(c) - r - log(weight), whatever beta is.
    """
    greatest_r = np.interp(np.sqrt(-np.log(np.maximum(np.arange(256), 1e-300) / 256)), _TAIL, _X) * 1.001
    reach = 2.0 ** ((np.arange(_REACH_LEVELS) + 1 - _REACH_LEVELS) / 4 + 1)
    c = np.minimum(reach[:, None] * np.exp(greatest_r), 60)
    cutoffs = np.ceil(-np.expm1(np.log1p(c) - c) * 2**32)
    cutoffs[:, 0] = 2**32
    return np.minimum(cutoffs, 2**32 - 1).astype(np.uint64).ravel()


_REACH_LEVELS = 128
_CUTOFFS = _cutoffs()


def draws(hashes: np.ndarray, log_weights: np.ndarray, first: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each draw, the shingle drawn for every document and its step; documents start at ``first``.

    All random numbers come from a shingle's own hash.  The smallest value of a document with weights of sum W is
    below log(8 / W) but for one draw in 3,000, so only shingles that can get there are looked at closely.
    """
    size = np.diff(first, append=len(hashes))
    weights = np.exp(log_weights)
    limit = np.repeat(np.log(8 / np.add.reduceat(weights, first)), size)
    reach = (limit + log_weights) / np.log(2)
    level = np.clip(np.ceil((reach - 1) * 4) + _REACH_LEVELS - 1, 0, _REACH_LEVELS - 1).astype(np.uint64) << np.uint64(8)
    owner = np.repeat(np.arange(len(first)), size)
    for number in range(count):
        own = mix(hashes + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64))
        near = np.flatnonzero(own >> np.uint64(32) <= _CUTOFFS[level | (own >> np.uint64(24) & np.uint64(0xFF))])
        value, t = _samples(own[near], log_weights[near])
        missed = np.bincount(owner[near[value <= limit[near]]], minlength=len(first)) == 0
        if missed.any():
            near = np.union1d(near, np.flatnonzero(missed[owner]))
            value, t = _samples(own[near], log_weights[near])
        starts = np.flatnonzero(np.diff(owner[near], prepend=-1))
        lowest = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), np.diff(starts, append=len(near))))
        lowest = lowest[np.flatnonzero(np.diff(owner[near[lowest]], prepend=-1))]
        yield near[lowest], t[lowest]


def band_keys(block: Block, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents that have a shingle, their keys by band, and how rare their shingles are on average."""
    owner, hashes, counts = shingles(block)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    keys = np.zeros((len(first), BANDS), dtype=np.uint64)
    if len(first):
        log_weights = weight_levels(hashes, counts, rarity) * (np.log(2) / _LEVELS_PER_DOUBLING)
        for number, (drawn, t) in enumerate(draws(hashes, log_weights, first, BANDS * BAND_ROWS)):
            band = number // BAND_ROWS
            keys[:, band] = mix(keys[:, band] * np.uint64(31) + mix(hashes[drawn]) + t.astype(np.int64).view(np.uint64))
    rare = rarity[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
    return owner[first], keys.view(np.int64), np.bincount(owner, rare, minlength=block.size)[owner[first]] / np.diff(first, append=len(owner))


_SIGNED = "doc_id long, text_hash long, whole_hash long, bands array<long>, oddness double"


def _sign(rarity: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            free_memory()
            for block in blocks(batch.column("text")):
                owner, keys, oddness = band_keys(block, rarity)
                whole = block.hashes(block.offsets[owner], block.offsets[owner + 1]).view(np.int64)
                rows = batch.take(pa.array(owner + block.first))
                flat = pa.ListArray.from_arrays(pa.array(np.arange(len(owner) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(whole), flat, pa.array(oddness)], names=[c.split()[0] for c in _SIGNED.split(", ")])

    return run


class _ShingleSet:
    """The shingles of one text with their weights, for exact comparison."""

    def __init__(self, text: str, rarity: np.ndarray) -> None:
        block = next(iter(blocks(pa.array([text], pa.string()))))
        _, self.hashes, counts = shingles(block)
        self.weights = 2 ** (weight_levels(self.hashes, counts, rarity) / _LEVELS_PER_DOUBLING)
        self.total = self.weights.sum()

    def similarity(self, other: _ShingleSet) -> float:
        """Weighted Jaccard similarity, or the plain one where it is higher.

        Rare shingles weigh more, and edits make rare ones, so the weights alone could part a pair that
        shares four fifths of its shingles.
        """
        _, mine, theirs = np.intersect1d(self.hashes, other.hashes, assume_unique=True, return_indices=True)
        low = np.minimum(self.weights[mine], other.weights[theirs]).sum()
        every = len(self.hashes) + len(other.hashes) - len(mine)
        return max(low / (self.total + other.total - low), len(mine) / every) if every else 0.0


def _compare(rarity: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            found = []
            for b, a, text in zip(batch.column("b").to_pylist(), batch.column("a").to_pylist(), batch.column("text")):
                own = _ShingleSet(text.as_py(), rarity)
                if a == b:
                    hub, hub_set = b, own
                elif b == hub and own.similarity(hub_set) >= least:
                    found.append((a, b))
            columns = list(zip(*found)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return run


def _similar(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough.

    Every b goes first in a stream of its partners, so that its shingles are built once for all of them.
    Partners of a b that has many are dealt out to several streams.
    """
    streams = pairs.groupBy("b").agg(F.ceil(F.count("*") / STREAM_TEXTS).alias("n"))
    dealt = pairs.join(streams, "b").select("a", "b", F.pmod(F.xxhash64("a"), "n").alias("stream"))
    wanted = dealt.unionByName(streams.select(F.col("b").alias("a"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("stream")))
    return (
        wanted.join(texts, wanted.a == texts.doc_id)
        .select("b", "stream", "a", "text")
        .repartition("b", "stream")
        .sortWithinPartitions("b", "stream", F.col("a") != F.col("b"))
        .mapInArrow(_compare(rarity, least), "a long, b long")
    )


def _rarest(rarity: np.ndarray, least: float):
    """The rarest shingles of each text, of which two similar texts share one, by plain and by weighted similarity.

    ``size`` is the weight of a text's shingles and ``rest`` that of this one and the more frequent ones.  Up to
    the first shingle that two texts share, in order of rarity, they have nothing in common, so the smaller
    ``rest`` bounds what they share.  ``leads`` marks the shingles that can link a text to one of its size or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.select(["node", "component"])  # taken once for every shingle, so without the text
            for block in blocks(batch.column("text")):
                owner, hashes, counts = shingles(block)
                rare = rarity[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort((hashes, -rare.astype(np.int64), owner))
                owner, hashes, counts = owner[order], hashes[order], counts[order]
                for measure, weights in enumerate((np.ones(len(hashes)), 2 ** (weight_levels(hashes, counts, rarity) / _LEVELS_PER_DOUBLING))):
                    size = np.bincount(owner, weights, minlength=block.size)
                    rest = np.cumsum(size)[owner] - np.cumsum(weights) + weights
                    size = size[owner]
                    wanted = rest >= least * size * _ROUNDING
                    rows = names.take(pa.array(owner[wanted] + block.first))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array((hashes[wanted] * np.uint64(2) + np.uint64(measure)).view(np.int64)),
                            rows.column("node"),
                            rows.column("component"),
                            pa.array(size[wanted]),
                            pa.array(rest[wanted]),
                            pa.array(rest[wanted] >= 2 * least / (1 + least) * size[wanted] * _ROUNDING),
                        ],
                        names=[c.split()[0] for c in _RAREST.split(", ")],
                    )

    return run


def _pairs_left(buckets: DataFrame, classes: DataFrame, texts: DataFrame, rarity: np.ndarray, least: float) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar, among the texts whose buckets hold several classes."""
    placed = buckets.join(classes, "node")
    open_ = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left = placed.join(open_.select("band", "key"), ["band", "key"], "left_semi").select("node", "component").distinct()
    left = left.join(texts, left.node == texts.doc_id).select("node", "component", "text")
    rarest = left.mapInArrow(_rarest(rarity, least), _RAREST).checkpoint()
    shared = rarest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rarest = rarest.join(shared.select("shingle"), "shingle", "left_semi")
    large, small = rarest.drop("leads").alias("l"), rarest.where("leads").alias("s")
    fits = F.least("l.rest", "s.rest") >= (F.col("l.size") + F.col("s.size")) * (least / (1 + least) * _ROUNDING)
    in_order = (F.col("l.size") > F.col("s.size")) | (F.col("l.size") == F.col("s.size")) & (F.col("l.node") > F.col("s.node"))
    apart = F.col("l.component") != F.col("s.component")
    pairs = large.join(small, (F.col("l.shingle") == F.col("s.shingle")) & apart & in_order & fits)
    return pairs.select(F.greatest("l.node", "s.node").alias("a"), F.least("l.node", "s.node").alias("b")).distinct()


def _joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after new links (a, b), which join whole ones."""
    of_a, of_b = (classes.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    joined = connected_components(links.join(of_a, "a").join(of_b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    return classes.join(joined, "component", "left").select("node", F.coalesce("lowest", "component").alias("component")).checkpoint()


def near_duplicate_classes(documents: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """The class of every document: doc_id, class_id (the smallest doc_id in it) and kept (true for that one).

    Two documents are in one class if a chain of texts leads from one to the other in which neighbours are
    equal or reach ``least_similarity``.  Texts that are null or have no word are in no class but their own,
    and so are rows without an id, which are kept.  Rows that repeat an id are one document.  Every input row
    gives one row; an empty table gives none; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rarity = shingle_rarity(rows)
    signed = rows.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = signed.mapInArrow(_sign(rarity), _SIGNED).checkpoint()
    distinct = signed.groupBy("text_hash", "whole_hash").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("oddness").alias("oddness"))
    buckets = distinct.select("node", "oddness", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = buckets.join(shared, ["band", "key"]).checkpoint()
    texts = rows.join(buckets.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()

    classes = buckets.select("node", F.col("node").alias("component")).distinct()
    spark = documents.sparkSession
    tested = links = nothing = spark.createDataFrame([], "a long, b long")
    in_bucket = Window.partitionBy("band", "key").orderBy("oddness", "node")
    while True:
        # The most typical text of each class in a bucket meets the bucket's first one and the one before it.
        present = buckets.join(classes, "node").groupBy("band", "key", "component").agg(F.min(F.struct("oddness", "node")).alias("first")).select("band", "key", "first.*")
        met = present.select(F.col("node").alias("a"), F.array(F.first("node").over(in_bucket), F.lag("node").over(in_bucket)).alias("met"))
        met = met.select("a", F.explode("met").alias("b"))
        pairs = met.where("b IS NOT NULL AND a <> b").distinct().join(tested, ["a", "b"], "left_anti").checkpoint()
        compared = pairs.count()
        if not compared:
            break
        links = _similar(pairs, texts, rarity, least_similarity).checkpoint()
        tested = tested.unionByName(pairs)
        if links.count() < WORTHWHILE * compared:
            break
        classes, links = _joined_classes(classes, links), nothing
    pairs = _pairs_left(buckets, classes, texts, rarity, least_similarity)
    pairs = pairs.join(tested.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti").checkpoint()
    links = links.unionByName(_similar(pairs, texts, rarity, least_similarity)).checkpoint()
    if not links.isEmpty():
        classes = _joined_classes(classes, links)

    # Equal texts share a node, and the classes of nodes are those of their texts.
    member = signed.join(distinct.select("text_hash", "whole_hash", "node"), ["text_hash", "whole_hash"])
    member = member.join(classes, "node", "left").select("doc_id", F.coalesce("component", "node").alias("class_id"))
    member = member.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    found = rows.select("doc_id").join(member, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
