"""A stored table that deliveries of revisions keep current, rewriting only a few revised rows.

The released rows are written once, as they come.  Revisions lie beside them, in parts by a hash of some key columns,
and stand for all released rows of their keys.  A delivery reads the parts that hold its keys, writes them anew and
leaves all other files as they are.  So what it writes follows from the number of revisions, not from the size of the
table.  Which files make up the table is written down in a version folder, which is moved in place as the last step:
a reader sees the table before a delivery or after it, and a delivery that was stopped leaves nothing but files that
no version names.

::

    <folder>/rows/<name>/part=-1/...    released rows, written once and never changed
    <folder>/rows/<name>/part=<n>/...   revised rows, likewise
    <folder>/versions/<number>/         parts (which rows folder holds each), deliveries, and a summary if there is one

Revisions may arrive late.  So every revised key keeps the publication time and id of the revision that made it what
it is, also where that was a deletion, and an older revision changes nothing.  Nothing is ever removed; old versions
stay readable until your own retention rule deletes them.  One writer works on a store at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronicle.functions import null_safe_equal
from chronicle.operators.joins import rows_with_keys, rows_without_keys
from chronicle.operators.revisions import latest_revisions
from chronicle.sinks.publish import _Files

#: The part of all released rows.
RELEASED = -1
#: What a stored row says about the revision that it comes from; all NULL or false for released rows.
ORIGIN = "_published_at timestamp, _update_id long, _deleted boolean"
DELIVERIES = "delivery string, revisions long, keys_applied long, rows_before long, rows_after long"

#: (summary so far, or None; rows that went; rows that came) -> new summary.
Summary = Callable[[DataFrame | None, DataFrame, DataFrame], DataFrame]


class KeyedStore:
    """The store in ``folder`` for rows of ``schema``; ``part_by`` are the key columns that decide a revised row's part."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: T.StructType,
        key: Sequence[str],
        part_by: Sequence[str] | None = None,
        parts: int = 64,
        summary: Summary | None = None,
    ):
        self.spark, self.folder, self.schema, self.key = spark, folder.rstrip("/"), schema, list(key)
        self.part_by, self.parts, self.summarise = list(part_by or key), parts, summary
        self._stored = T.StructType([*schema.fields, *T.StructType.fromDDL(ORIGIN).fields])
        self._files = _Files(spark, self.folder)

    # ------------------------------------------------------------- reading
    @property
    def version(self) -> int | None:
        """The number of the current version; None before the first."""
        return max((int(n) for n in self._files.names(f"{self.folder}/versions") if n.isdigit()), default=None)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/versions/{self.version}/{name}.parquet")

    def _parts(self) -> dict[int, tuple[str, int]]:
        """The rows folder of each part and how many of its rows are current; at most ``parts`` and the released rows."""
        return {r.part: (r.folder, r.rows) for r in self._table("parts").collect()}

    def _read(self, parts: dict[int, tuple[str, int]]) -> DataFrame:
        paths = [f"{self.folder}/rows/{folder}/part={part}" for part, (folder, _) in parts.items()]
        return self.spark.read.schema(self._stored).parquet(*paths) if paths else self.spark.createDataFrame([], self._stored)

    def rows(self) -> DataFrame:
        """The current rows."""
        parts = self._parts()
        revised = self._read({p: at for p, at in parts.items() if p != RELEASED})
        released = self._read({RELEASED: parts[RELEASED]})
        return rows_without_keys(released, revised, self.key).unionByName(revised.where("NOT _deleted")).select(*self.schema.names)

    def deliveries(self) -> DataFrame:
        """One row per delivery since the release."""
        return self._table("deliveries")

    def summary(self) -> DataFrame:
        return self._table("summary")

    def data_files(self) -> set[str]:
        """The files that the current version is made of."""
        return set(self._read(self._parts()).inputFiles())

    # ------------------------------------------------------------- writing
    def release(self, rows: DataFrame) -> None:
        """Start anew with these rows, repeats included."""
        released = rows.select(*self.schema.names, F.lit(None).cast("timestamp").alias("_published_at"), F.lit(None).cast("long").alias("_update_id"), F.lit(False).alias("_deleted"))
        name = uuid.uuid4().hex
        released.write.parquet(f"{self.folder}/rows/{name}/part={RELEASED}")
        written = self._read({RELEASED: (name, 0)})
        self._commit({RELEASED: (name, written.count())}, self.spark.createDataFrame([], DELIVERIES), None, written.limit(0), written)

    def apply(self, delivery: str, revisions: DataFrame) -> None:
        """Bring the rows up to date with a delivery, known by its name; one that was applied before changes nothing.

        The revision of a key with the latest ``published_at``, then the largest ``update_id``, counts among all
        delivered so far.  An upsert leaves the key with its one row, a deletion with none.
        """
        log = self.deliveries()
        if not log.where(F.col("delivery") == delivery).isEmpty():
            return
        parts = self._parts()
        payload = [c for c in self.schema.names if c not in self.key]
        held = []

        def kept_for_now(rows: DataFrame) -> DataFrame:
            held.append(rows.persist())
            return held[-1]

        try:
            newest = kept_for_now(latest_revisions(revisions, self.key, payload).withColumn("part", self._part()))
            met = {r.part for r in newest.select("part").distinct().collect()}
            known = self._read({p: parts[p] for p in met if p in parts})
            beaten = (F.col("k._published_at") > F.col("n.published_at")) | ((F.col("k._published_at") == F.col("n.published_at")) & (F.col("k._update_id") >= F.col("n.update_id")))
            won = kept_for_now(newest.alias("n").join(known.alias("k"), null_safe_equal("n", "k", self.key) & beaten, "left_anti"))
            counts = won.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()
            old = self._read({p: parts[p] for p in (r.part for r in counts) if p in parts})
            same_key = null_safe_equal("o", "w", self.key)
            came = won.select(*self.schema.names, F.col("published_at").alias("_published_at"), F.col("update_id").alias("_update_id"), (F.col("change") == "delete").alias("_deleted"))
            new = dict(parts)
            went = old.alias("o").join(won.select(*self.key).alias("w"), same_key, "left_semi")
            if counts:
                kept = old.alias("o").join(won.select(*self.key).alias("w"), same_key, "left_anti")
                new |= self._write(kept.unionByName(came))
                # Released rows go with the first revision of their key.
                first = won.select(*self.key).alias("w").join(old.alias("o"), same_key, "left_anti")
                replaced = kept_for_now(rows_with_keys(self._read({RELEASED: parts[RELEASED]}), first, self.key))
                folder, current = parts[RELEASED]
                new[RELEASED] = folder, current - replaced.count()
                went = went.unionByName(replaced)
            entry = (delivery, revisions.count(), sum(r.n for r in counts), sum(n for _, n in parts.values()), sum(n for _, n in new.values()))
            self._commit(new, log.unionByName(self.spark.createDataFrame([entry], DELIVERIES)), self.summary() if self.summarise else None, went, came)
        finally:
            for rows in held:
                rows.unpersist()

    def _part(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.part_by), F.lit(self.parts)).cast("int")

    def _write(self, rows: DataFrame) -> dict[int, tuple[str, int]]:
        """Write whole parts of revised rows into a folder of their own."""
        name = uuid.uuid4().hex
        path = f"{self.folder}/rows/{name}"
        rows.withColumn("part", self._part()).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        stored = T.StructType([*self._stored.fields, T.StructField("part", T.IntegerType())])
        counts = self.spark.read.schema(stored).parquet(path).groupBy("part").agg(F.count_if(~F.col("_deleted")).alias("n"))
        return {r.part: (name, r.n) for r in counts.collect()}

    def _commit(self, parts: dict[int, tuple[str, int]], deliveries: DataFrame, summary: DataFrame | None, went: DataFrame, came: DataFrame) -> None:
        draft = f"{self.folder}/versions/_draft-{uuid.uuid4().hex}"
        listed = [(part, folder, n) for part, (folder, n) in sorted(parts.items())]
        self.spark.createDataFrame(listed, "part int, folder string, rows long").coalesce(1).write.parquet(f"{draft}/parts.parquet")
        deliveries.coalesce(1).write.parquet(f"{draft}/deliveries.parquet")
        if self.summarise:
            self.summarise(summary, went.where("NOT _deleted"), came.where("NOT _deleted")).write.parquet(f"{draft}/summary.parquet")
        number = self.version
        self._files.rename(draft, f"{self.folder}/versions/{0 if number is None else number + 1}")
