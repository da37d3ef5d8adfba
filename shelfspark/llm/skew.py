"""Equi-joins in which one key may hold a large share of all rows.

Rows of a frequent key are dealt over several shares, and the other side's row for that
key is repeated once per share, so no task gets the whole key.  Only keys above
1/10,000 of all rows count as frequent, so at most 10,000 of them exist and their table
is safe to broadcast at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FREQUENT = 10_000  # bound on the number of frequent keys
SHARE_ROWS = 1_000  # a share is at least this large


def frequent_keys(counts: DataFrame, key: str, n: str) -> DataFrame:
    """``_frequent`` and ``_shares`` of at most 10,000 keys, from ``counts`` with one row of ``n`` rows per key."""
    total = counts.agg(F.coalesce(F.sum(n), F.lit(0))).first()[0]
    share = max(SHARE_ROWS, -(-total // MOST_FREQUENT))
    large = counts.where(F.col(n) > share)
    return large.select(F.col(key).alias("_frequent"), F.ceil(F.col(n) / share).cast("int").alias("_shares"))


def deal(rows: DataFrame, frequent: DataFrame, key: str, by: Column) -> DataFrame:
    """``rows`` with ``_share``: 0, or for a frequent key one of its shares, chosen by a hash of ``by``."""
    known = rows.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
    share = F.pmod(F.xxhash64(by), F.coalesce("_shares", F.lit(1))).cast("int")
    return known.withColumn("_share", share).drop("_frequent", "_shares")


def repeat(rows: DataFrame, frequent: DataFrame, key: str) -> DataFrame:
    """``rows`` once for every ``_share`` that :func:`deal` gives to rows of their key."""
    known = rows.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
    shares = F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)
    return known.withColumn("_share", F.explode(shares)).drop("_frequent", "_shares")
