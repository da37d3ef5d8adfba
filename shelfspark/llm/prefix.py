"""Running sums within groups of any size.

A window over a hot group would sort all of it in one task.  Here rows are ordered by a
uniform hash key, so equal key ranges ("slices") of about ``SLICE_ROWS`` rows divide every group
evenly.  Slice totals give each slice its offset, and only the rows of one slice are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_ROWS = 2000


def with_sum_before(rows: DataFrame, group: str, weight: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the BIGINT sum of ``weight`` over the rows before each row in its group.

    The order is that of a hash of the ``order`` columns, which should identify a
    row; rows equal in all of them follow each other.  NULL is a group of its
    own.  ``rows`` is read three times, so pass a stored table.
    """
    keyed = rows.withColumns({"_key": F.xxhash64(*order, F.lit("order")), "_weight": weight})
    counts = rows.groupBy(F.col(group).alias("_of")).agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("_slices"))
    keyed = keyed.join(counts, F.col(group).eqNullSafe(F.col("_of"))).drop("_of")
    place = F.floor((F.col("_key") / 2.0**64 + 0.5) * F.col("_slices"))
    keyed = keyed.withColumn("_slice", F.least(place, F.col("_slices") - 1).cast("bigint"))

    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(F.sum("_weight").alias("_sum"))
    offsets = totals.select("_group", "_at", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))

    placed = keyed.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
    inside = Window.partitionBy("_group", "_at").orderBy("_key", *order, "_weight").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_weight").over(inside), F.lit(0))
    return placed.withColumn(name, before.cast("bigint")).drop(
        "_key", "_weight", "_slices", "_slice", "_group", "_at", "_offset"
    )
