"""Exact top-k search by inner product over integer-valued vectors.

The candidates are dealt into shards and every shard meets all queries once.  Inside a shard the scores of
a block of queries and a tile of candidates come from one matrix product; of each tile only the k best
survive, and the survivors of all tiles and shards are merged in a tree.  Nothing is broadcast: a task
holds one shard of candidates and streams the queries past it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates that one task holds at once; more candidates make more shards.
SHARD_ROWS = 200_000
#: Candidates and queries of one matrix product.
TILE_ROWS, QUERY_ROWS = 8192, 256
#: Shards whose lists one merging step joins.
FAN_IN = 64

_PARTIAL = "query_id long, vec_id long, score long, shard int"


def _integer_vectors(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that take part, their dimension, and their components one after another."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(values * scale)
        bad = np.concatenate(([0], np.cumsum(~(np.abs(values) < 2**62))))
    ends = np.cumsum(lengths)
    good = bad[ends] == bad[ends - lengths]
    return np.flatnonzero(good), lengths, values


def _by_dimension(ids: np.ndarray, vectors: pa.Array, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    rows, lengths, values = _integer_vectors(vectors, scale)
    starts = np.cumsum(lengths) - lengths
    for dim in np.unique(lengths[rows]):
        own = rows[lengths[rows] == dim]
        yield int(dim), ids[own], values[starts[own][:, None] + np.arange(dim)]


def _norm(matrix: np.ndarray) -> float:
    return float(np.sqrt((matrix * matrix).sum(axis=1).max())) if len(matrix) else 0.0


class _Shard:
    """The candidates of one shard and dimension, in order of id."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        ids = np.concatenate([p[0] for p in parts])
        order = np.argsort(ids, kind="stable")
        self.ids, self.matrix = ids[order], np.concatenate([p[1] for p in parts])[order]
        self.norm = _norm(self.matrix)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best candidates of each query: query ids, candidate ids and scores."""
        # No partial sum of a product exceeds the product of the norms, so this type holds every one exactly.
        bound = self.norm * _norm(queries)
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        queries = queries.astype(kind)
        found_ids, found = [], []
        for at in range(0, len(self.ids), TILE_ROWS):
            ids, tile = self.ids[at : at + TILE_ROWS], self.matrix[at : at + TILE_ROWS].astype(kind)
            ids, scores = _select(np.broadcast_to(ids, (len(queries), len(ids))), (queries @ tile.T).astype(np.int64), query_ids, k)
            found_ids.append(ids)
            found.append(scores)
        ids, scores = _select(np.concatenate(found_ids, axis=1), np.concatenate(found, axis=1), query_ids, k)
        real = ids != query_ids[:, None]
        return np.repeat(query_ids, real.sum(axis=1)), ids[real], scores[real]


def _select(ids: np.ndarray, scores: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores; the columns hold ascending ids among equal scores, which go first.

    A query's own row stands last, so it stays only where fewer than k others exist.
    """
    width = scores.shape[1]
    low = -np.iinfo(np.int64).max
    own = ids == query_ids[:, None]
    if width and np.abs(scores).max() < 2**62 // width:
        rank = scores * width - np.arange(width)
        rank[own] = low
        cut = np.argpartition(-rank, min(k, width) - 1, axis=1)[:, :k] if width > k else np.broadcast_to(np.arange(width), scores.shape)
        order = np.take_along_axis(cut, np.argsort(-np.take_along_axis(rank, cut, 1), axis=1, kind="stable"), 1)
    else:
        order = np.stack([np.lexsort((np.arange(width), ~s, o))[:k] for s, o in zip(scores, own)]) if width else np.zeros(scores.shape, int)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _search(k: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, ready = None, {}, {}
        for batch in batches:
            shards, is_query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                if b == a:
                    continue
                if shards[a] != shard:
                    shard, parts, ready = shards[a], {}, {}
                ids = batch.column("id").slice(a, b - a).to_numpy()
                for dim, own, matrix in _by_dimension(ids, batch.column("vector").slice(a, b - a), scale):
                    if not is_query[a]:
                        parts.setdefault(dim, []).append((own, matrix))
                        continue
                    if dim not in ready and dim in parts:
                        ready[dim] = _Shard(parts.pop(dim))
                    for at in range(0, len(own) if dim in ready else 0, QUERY_ROWS):
                        query_ids, found, scores = ready[dim].best(own[at : at + QUERY_ROWS], matrix[at : at + QUERY_ROWS], k)
                        yield pa.RecordBatch.from_pydict({"query_id": query_ids, "vec_id": found, "score": scores, "shard": np.full(len(found), shard, dtype=np.int32)})

    return run


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Components are compared as ``floor(scale * x)``.  Returns query_id, rank (from 1), vec_id and score; equal
    scores go by smaller id, and a query has fewer than k rows only if fewer candidates exist.  Vectors that
    are null or hold null, non-finite or unrepresentably large components take no part, nor do rows without
    an id.  Vectors are compared with those of the same length only.  Repeated rows are all candidates, but
    no row with the query's own id.  An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL")
    spark = vectors.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // SHARD_ROWS))
    candidates = rows.select("id", "vector", F.lit(False).alias("is_query"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = rows.where("is_query").select("id", "vector", "is_query", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    best = (
        candidates.unionByName(queries)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(_search(k, scale), _PARTIAL)
    )
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        best = _merged(best.withColumn("shard", F.pmod("shard", F.lit(shards)).cast("int")), ["query_id", "shard"], k).drop("rank")
    return _merged(best, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def _merged(lists: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
