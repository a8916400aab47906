"""Placement of documents in shards by a hierarchical weighted hash tree.

A row descends from the root through regions and racks to a shard.  At every level each child draws a number
from a hash of the row's key and the child's name, scaled by the child's weight, and the smallest draw wins.
A draw depends on nothing but the key and that child, so a change of weights moves rows only between the
subtrees whose weights changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Regions of the starting tree, each with its racks, each with its shards.
BASE_TREE = {"region0": {"rack0": [0, 1], "rack1": [2, 3]}, "region1": {"rack0": [4, 5], "rack1": [6, 7]}}
#: Parts of a shard in which rows are numbered independently of each other.
SLOT_BUCKETS = 1024


def shard_tree(shards: int) -> dict[str, dict[str, list[int]]]:
    """The tree of that many shards: the starting tree cut to size, or grown by one region for each further shard.

    A new shard stands in a region of its own.  So its weight changes no draw between older shards, and it
    takes rows without making any other row move.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    tree = {}
    for region, racks in BASE_TREE.items():
        kept = {rack: [s for s in members if s < shards] for rack, members in racks.items()}
        if kept := {rack: members for rack, members in kept.items() if members}:
            tree[region] = kept
    base = sum(len(members) for racks in BASE_TREE.values() for members in racks.values())
    return tree | {f"region-of-{s}": {"rack0": [s]} for s in range(base, shards)}


def _draw(key: Column, name: str, weight: int) -> Column:
    """An exponential draw with the child's weight as its rate; the chance to have the smallest is in proportion to it."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _choose(children: list[tuple[str, int, Column]], key: Column) -> Column:
    """The value of the child with the smallest draw; a single child needs none."""
    if len(children) == 1:
        return children[0][2]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child")) for i, (name, weight, _) in enumerate(children)]
    winner = F.least(*draws)["child"]
    chosen = F.lit(None).cast("int")
    for i, (_, _, value) in enumerate(children):
        chosen = F.when(winner == i, value).otherwise(chosen)
    return chosen


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards`` equally large ones, as an expression."""
    regions = []
    for region, racks in shard_tree(shards).items():
        levels = []
        for rack, members in racks.items():
            leaves = [(f"{region}/{rack}/{s}", 1, F.lit(s)) for s in members]
            levels.append((f"{region}/{rack}", len(members), _choose(leaves, key)))
        regions.append((region, sum(len(m) for m in racks.values()), _choose(levels, key)))
    return _choose(regions, key)


def place_in_shards(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with its shard, its slot there, and its shard if there were one more.

    Returns doc_id, size (UTF-8 bytes of the text, none for a null, plus 1), text_crc32, law, shard, slot and
    grown_shard.  The law is ``key``: id and shard count alone decide.  Rows without an id share a shard;
    repeated rows get slots of their own.  Slots count from 0 without gaps.  An empty table gives no rows;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    placed = documents.select(
        key.alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
    ).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).cast("int"))
    # Rows are numbered inside small parts; a part starts where those before it end.
    parts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(own) - 1)
        .join(F.broadcast(parts), ["shard", "bucket"])  # shards x SLOT_BUCKETS rows at most
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"), "grown_shard")
    )
