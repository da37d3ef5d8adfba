"""Distributed row positions in a global order.

``row_number()`` over an unpartitioned window moves every row to one task.
:func:`with_position` numbers rows the way a sorted distributed table allows:
range-partition and sort, materialise the result with a reliable checkpoint
so that partition numbers are stable, count rows per partition, and add to
each row the number of rows in earlier partitions.  Only one row per
partition reaches the small offset table, which is broadcast back; its size
is bounded by the partition count, not by the data.
:func:`with_running_total` sums a weight column over earlier rows the same way, and
:func:`quantiles` reads exact quantiles off the positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.plans.workspace import ensure_checkpoint_dir


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based BIGINT ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (add a unique tie-breaker) for positions to
    be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(name, position).drop("_part", "_mid", "_first", "_offset")


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned and
    checkpointed as in :func:`with_position`; each partition sums its own
    rows, and the offset of each partition comes from a table with one row per
    partition, which is broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part")).checkpoint(eager=True)
    per_part = tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    total = (F.col("_offset") + F.col("_local")).cast("bigint")
    return summed.join(F.broadcast(offsets), "_part").withColumn(name, total).drop("_part", "_local", "_offset")


def quantiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, n, median, p90`` of the non-NULL values of each group, exactly.

    ``median`` is the mean of the two middle values for an even count, and ``p90`` the smallest value that at
    least 90% of them don't exceed.  The values are sorted over all tasks, so memory doesn't grow with
    the number of distinct ones, as that of ``percentile`` does.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_value"))
    placed = with_position(rows, [F.col(group), F.col("_value")], "_position")
    sizes = placed.groupBy(group).agg(F.count(F.lit(1)).alias("n"), (F.min("_position") - 1).alias("_before"))
    rank = F.col("_position") - F.col("_before")
    n = F.col("n")
    middle = (rank == F.floor((n + 1) / 2)) | (rank == F.floor(n / 2) + 1)
    last = rank == F.floor((9 * n + 9) / 10)
    wanted = placed.join(sizes, group).where(middle | last)
    return wanted.groupBy(group, "n").agg(
        F.avg(F.when(middle, F.col("_value"))).alias("median"), F.max(F.when(last, F.col("_value"))).alias("p90")
    )
