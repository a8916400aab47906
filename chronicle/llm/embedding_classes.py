"""Near-duplicate vectors by spherical-cap filters.

Many directions are spread over the sphere, and a vector passes the filter of a direction if it lies in the cap
around it.  Two vectors at a small angle lie in many caps together, others hardly ever, so only vectors that
share a filter are compared.  A direction is a product code: one codeword for each block of the (rotated)
dimensions.  That makes far more directions than are ever written down, and still the few caps around a vector
are found block by block, leaving out every beginning that can't reach the cap any more.

Equal vectors are one from the start.  The vectors of a filter meet in matrix products of bounded size, spread
over tasks if there are many, and give back sums and a spanning set of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronicle.llm.components import connected_components
from chronicle.session import ensure_checkpoint_dir

LEAST_COSINE = 0.98
#: Caps that every vector joins, the nearest ones, and the share of vectors that lie in no more than these.
LEAST_CAPS, CAP_QUANTILE = 32, 0.9
#: Narrower caps than this (as a cosine) would part similar vectors; short vectors have fewer directions instead.
GREATEST_HEIGHT = 0.75
#: Blocks of dimensions, each with its own codewords.
CODE_BLOCKS = 4
#: Vectors of one filter that a task holds from either side; more are spread over a grid of tasks.
TILE_ROWS = 2048

_SLICE_ROWS = 512
_BEST_WORDS = 4


class CapFilters:
    """The directions for vectors of one length, and how near one must be to pass."""

    def __init__(self, dimension: int, codewords: int) -> None:
        self._spread(dimension, codewords)
        while self.height > GREATEST_HEIGHT and codewords > 2:
            codewords //= 2
            self._spread(dimension, codewords)

    def _spread(self, dimension: int, codewords: int) -> None:
        rng = np.random.default_rng(dimension * 1009 + codewords)
        rotation = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
        # A codeword has the length of an average block, so that four of them make a direction of length 1.
        self.codes = []
        for part in np.array_split(rotation, min(CODE_BLOCKS, dimension)):
            code = rng.normal(size=(codewords, len(part)))
            code *= np.sqrt(len(part) / dimension) / np.linalg.norm(code, axis=1, keepdims=True)
            self.codes.append(code @ part)
        probe = rng.normal(size=(1000, dimension))
        probe /= np.linalg.norm(probe, axis=1, keepdims=True)
        self.height = float(np.quantile(self._near([probe @ code.T for code in self.codes]), CAP_QUANTILE))

    def _near(self, scores: list[np.ndarray]) -> np.ndarray:
        """For each vector a height that at least LEAST_CAPS directions reach, found among its best codewords."""
        sums = np.zeros((len(scores[0]), 1))
        for own in scores:
            best = -np.partition(-own, min(_BEST_WORDS, own.shape[1]) - 1, axis=1)[:, :_BEST_WORDS]
            sums = (sums[:, :, None] + best[:, None, :]).reshape(len(own), -1)
        least = min(LEAST_CAPS, sums.shape[1])
        return -np.partition(-sums, least - 1, axis=1)[:, least - 1] - 1e-9

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector and filter for all directions whose caps hold a unit vector, or its nearest ones if these are too few."""
        scores = [vectors @ code.T for code in self.codes]
        height = np.minimum(self.height, self._near(scores))
        best = np.array([own.max(axis=1) for own in scores])
        later = np.vstack((np.cumsum(best[::-1], axis=0)[::-1][1:], np.zeros(len(vectors))))  # the most that later blocks add
        owner, total, name = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for block, own in enumerate(scores):
            # Only the codewords that the best ones of all other blocks could make good.
            useful = int((own >= (height - best.sum(axis=0) + best[block])[:, None]).sum(axis=1).max())
            words = np.argpartition(-own, useful - 1, axis=1)[:, :useful]
            reached = total[:, None] + np.take_along_axis(own, words, 1)[owner]
            at, word = np.nonzero(reached >= (height - later[block])[owner][:, None])
            name = name[at] * own.shape[1] + words[owner[at], word]
            owner, total = owner[at], reached[at, word]
        return owner, name


@lru_cache(maxsize=4)
def _filters(dimension: int, codewords: int) -> CapFilters:
    return CapFilters(dimension, codewords)


def _unit_rows(vectors: pa.Array, dimension: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign(codewords: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dimension in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dimension))
                for at in range(0, own.num_rows, _SLICE_ROWS):
                    part = own.slice(at, _SLICE_ROWS)
                    owner, caps = _filters(int(dimension), codewords).of(_unit_rows(part.column("vector"), int(dimension)))
                    offsets = np.searchsorted(owner, np.arange(part.num_rows + 1))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("node"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(caps))], names=["node", "caps"]
                    )

    return run


class _Side:
    """Vectors of one filter, from one side of the grid."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks().sort_by("node")
        self.nodes, self.copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy().astype(np.float64)
        vectors = rows.column("vector").combine_chunks()
        self.vectors = _unit_rows(vectors, len(vectors[0]))
        caps = rows.column("caps").combine_chunks()
        self.cap, self.cap_row = caps.flatten().to_numpy(), np.repeat(np.arange(len(self.nodes)), caps.value_lengths().to_numpy())

    def earlier_caps(self, wanted: np.ndarray) -> np.ndarray:
        """Which of the wanted filters each vector has passed: 0 or 1."""
        out = np.zeros((len(self.nodes), len(wanted)), dtype=np.float32)
        at = np.searchsorted(wanted, self.cap)
        hit = (at < len(wanted)) & (wanted[np.minimum(at, len(wanted) - 1)] == self.cap) if len(wanted) else np.zeros(len(at), dtype=bool)
        out[self.cap_row[hit], at[hit]] = 1
        return out


def _links(one: _Side, other: _Side, cap: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node, number of vectors linked to it here, and a node that it is connected with, for both sides.

    A pair counts where it meets first, in the smallest filter that both have passed.
    """
    same = one is other
    shared = np.intersect1d(one.cap[one.cap < cap], other.cap[other.cap < cap])
    others_before = other.earlier_caps(shared)
    before = others_before if same else one.earlier_caps(shared)
    linked = np.zeros((len(one.nodes), len(other.nodes)), dtype=bool)
    for at in range(0, len(one.nodes), _SLICE_ROWS):
        rows = slice(at, at + _SLICE_ROWS)
        linked[rows] = one.vectors[rows] @ other.vectors.T >= least
        if linked[rows].any() and len(shared):
            linked[rows] &= before[rows] @ others_before.T < 0.5
    if same:
        np.fill_diagonal(linked, False)
    row, column = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(row):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    linked = linked[np.ix_(row, column)]
    counts = [(one.nodes[row], linked @ other.copies[column])]
    if not same:
        counts.append((other.nodes[column], one.copies[row] @ linked))
    # Both sides take on the lowest node that links lead to, until nothing changes.
    lowest, others_lowest = one.nodes[row], other.nodes[column]
    top = np.iinfo(np.int64).max
    while True:
        reached = np.concatenate([np.where(linked[at : at + _SLICE_ROWS], others_lowest, top).min(axis=1) for at in range(0, len(row), _SLICE_ROWS)])
        new = np.minimum(lowest, reached)
        back = np.min([np.where(linked[at : at + _SLICE_ROWS], new[at : at + _SLICE_ROWS, None], top).min(axis=0) for at in range(0, len(row), _SLICE_ROWS)], axis=0)
        others_new = np.minimum(others_lowest, back)
        if same:
            new = others_new = np.minimum(new, others_new)
        if (new == lowest).all() and (others_new == others_lowest).all():
            break
        lowest, others_lowest = new, others_new
    return (
        np.concatenate([nodes for nodes, _ in counts]),
        np.concatenate([n for _, n in counts]).astype(np.int64),
        lowest if same else np.concatenate((lowest, others_lowest)),
    )


_GROUP = ("label_hash", "dimension", "cap", "cell", "cell_to")


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in _GROUP])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                key = tuple(keys[:, a])
                if key != group:
                    yield from _settle(group, parts, least)
                    group, parts = key, []
                parts.append(batch.slice(a, b - a))
        yield from _settle(group, parts, least)

    return run


def _settle(group: tuple | None, parts: list[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    _, _, cap, cell, cell_to = group
    if cell == cell_to:
        one = other = _Side(rows)
    else:
        own = rows.column("own").to_numpy()
        if own.min() == own.max():
            return
        one, other = _Side(rows.filter(pa.array(own == cell))), _Side(rows.filter(pa.array(own == cell_to)))
    nodes, links, lowest = _links(one, other, cap, least)
    if len(nodes):
        yield pa.RecordBatch.from_pydict({"node": nodes, "links": links, "lowest": lowest})


def _codewords(vectors: int) -> int:
    """So many that the caps of unrelated vectors seldom coincide: a power of 2 for each block."""
    wanted = 16.0 * LEAST_CAPS * max(1, vectors)
    return 1 << max(3, int(np.ceil(np.log2(wanted) / CODE_BLOCKS)))


def embedding_classes(vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Classes of vectors that have one label and nearly one direction: vec_id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and their cosine, in double precision, reaches
    ``least_cosine``.  ``n_links`` counts the other vectors linked to one directly, ``component_id`` is the smallest
    id that links lead to, its own included, and ``kept`` marks the vector of that id.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, nor do those
    without a label or an id; rows without an id are kept.  Only vectors of one length are compared.  Rows that
    repeat an id, label and vector are one vector; other rows of that id are vectors of their own.  Every input
    row gives one row; an empty table gives none; other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    # Two hashes stand for label and vector, so that the vectors themselves are shuffled once only.
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "vector"))).withColumn("key2", F.when(usable, F.xxhash64(F.lit(1), "vector", "label")))
    equal = (
        rows.where("key IS NOT NULL")
        .groupBy("key", "key2")
        .agg(F.min("vec_id").alias("lowest_id"), F.count_distinct("vec_id").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .select("key", "key2", "lowest_id", "copies", F.xxhash64("label").alias("label_hash"), "vector", F.size("vector").cast("long").alias("dimension"))
        .withColumn("node", F.monotonically_increasing_id())  # fixed by the checkpoint
        .checkpoint()
    )
    caps = equal.select("node", "vector").mapInArrow(_assign(_codewords(equal.count())), "node long, caps array<long>").checkpoint()
    links = _linked(equal, caps, least_cosine).checkpoint()

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    found = (
        equal.select("key", "key2", "node", "lowest_id", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(classes, "node", "left")
        .select("key", "key2", "lowest_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    lowest = found.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    found = rows.select("vec_id", "key", "key2").join(found.join(lowest, "component"), ["key", "key2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _linked(equal: DataFrame, caps: DataFrame, least_cosine: float) -> DataFrame:
    """For each node and place where it has links: their number, and a node that it is connected with."""
    same_kind = ["label_hash", "dimension", "cap"]
    met = caps.join(equal.select("node", "label_hash", "dimension"), "node").select("node", "label_hash", "dimension", F.explode("caps").alias("cap"))
    filters = met.groupBy(*same_kind).agg(F.count("*").alias("n")).where("n > 1")
    filters = filters.select(*same_kind, F.ceil(F.col("n") / TILE_ROWS).cast("long").alias("cells"))
    placed = met.join(filters, same_kind).withColumn("own", F.pmod(F.xxhash64("node"), "cells"))
    dealt = placed.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
    dealt = dealt.select("node", *same_kind, "own", F.least("own", "partner").alias("cell"), F.greatest("own", "partner").alias("cell_to"))
    content = equal.select("node", "copies", "vector").join(caps, "node")
    return dealt.join(content, "node").repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(_compare(least_cosine), "node long, links long, lowest long")
