"""Join shapes that stay balanced when one key holds a large share of rows, or that move few rows of a wide table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronicle.functions import null_safe_equal

# Hash values of keys that a table of bits tells apart; it takes a bit for each, 16 MB.
KEY_HASHES = 2**27


def fanout_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``left LEFT JOIN right USING (keys)`` for a small-per-key left side.

    Equal to the plain left join (keys first, then left, then right columns;
    NULL keys never match), but planned as

    * an inner join with ``right`` as the streamed side, so a key with many
      right rows is streamed rather than buffered, AQE may split it as a skewed
      partition, and a small ``left`` can be broadcast by Spark's size check;
    * plus the ``left`` rows without a match, found by an anti join against
      the distinct right keys (an aggregate, so a hot key is one row).
    """
    keys = list(keys)
    right_only = [c for c in right.columns if c not in keys]
    left_only = [c for c in left.columns if c not in keys]
    matched = right.join(left, keys, "inner").select(*keys, *left_only, *right_only)
    right_keys = right.select(*keys).distinct()
    unmatched = left.join(right_keys, keys, "left_anti")
    for c in right_only:
        unmatched = unmatched.withColumn(c, _null_like(right, c))
    return matched.unionByName(unmatched.select(*keys, *left_only, *right_only))


def _null_like(df: DataFrame, column: str) -> Column:
    return F.lit(None).cast(df.schema[column].dataType)


def _key_bits(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The hash values that occur among ``keys``, as bitmaps of 4 KB."""
    hashed = keys.select(_key_hash(key).alias("_hash"))
    placed = hashed.select(F.bitmap_bucket_number("_hash").alias("_bucket"), F.bitmap_bit_position("_hash").alias("_bit"))
    return placed.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def _key_hash(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_HASHES)) + 1


def _maybe(rows: DataFrame, keys: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Rows whose key's hash occurs among ``keys`` (``left_semi``), or all others (``left_anti``); no row is moved."""
    own = _key_hash([f"r.{k}" for k in key])
    place = F.bitmap_bit_position(own)
    byte = F.ascii(F.decode(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    found = (F.bitmap_bucket_number(own) == F.col("_bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return rows.alias("r").join(F.broadcast(_key_bits(keys, key)), found, how)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key occurs among ``keys``, NULL equal to NULL; both sides have the key columns in the same types.

    Meant for many wide rows and far fewer keys: a small table of bits sorts out nearly all other rows where they
    are read, and only the rest is joined.
    """
    return _maybe(rows, keys, key, "left_semi").alias("r").join(keys.select(*key).alias("k"), null_safe_equal("r", "k", key), "left_semi")


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """All rows but those of :func:`rows_with_keys`, found in the same way."""
    doubtful = _maybe(rows, keys, key, "left_semi").alias("r").join(keys.select(*key).alias("k"), null_safe_equal("r", "k", key), "left_anti")
    return _maybe(rows, keys, key, "left_anti").unionByName(doubtful)
