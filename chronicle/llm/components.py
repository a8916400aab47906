"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronicle.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a long, b long): node and component, the smallest node in it.

    Every node joins its lowest neighbour, and the graph shrinks to the joined nodes until no link is left.
    Every other step goes by hashes in place of ids: ids resolve stars at once, hashes shorten chains.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    step = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(_rank("b", step)).alias("low")).select("a", F.least("low", _rank("a", step))["node"].alias("to")).checkpoint()
        roots = roots.join(joined, roots.root == joined.a, "left").select("node", F.coalesce("to", "root").alias("root"))
        links = links.join(joined, "a").select(F.col("to").alias("a"), "b")
        links = links.join(joined.select(F.col("a").alias("b"), F.col("to").alias("c")), "b").select("a", F.col("c").alias("b")).where("a <> b").distinct().checkpoint()
        step += 1
        if step % 4 == 0:
            roots = roots.checkpoint()  # keeps the plan short
    lowest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(lowest, "root").select("node", "component")


def _rank(node: str, step: int) -> Column:
    return F.struct((F.lit(0) if step % 2 == 0 else F.xxhash64(F.lit(step), F.col(node))).cast("long").alias("rank"), F.col(node).alias("node"))
