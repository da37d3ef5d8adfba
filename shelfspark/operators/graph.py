"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.plans.workspace import saved


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-hangs neighbours on the smallest node around: larger ones if ``both_ways``, else the smaller ones and the node."""
    around = edges.union(edges.select("b", "a")) if both_ways else edges
    least = around.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    met = around.join(least, F.col("a") == F.col("u"))
    if both_ways:
        new = met.where("b > a").select(F.col("b").alias("a"), F.least("m", "u").alias("b"))
    else:
        new = met.select("b", "m").union(least.select("u", "m")).toDF("a", "b")
    return new.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with an edge to another.

    ``edges`` has two columns of one type that has an order; direction, repeats and loops do not
    matter.  Nodes hang themselves on ever smaller neighbours until every
    component is a star, which takes a number of rounds that grows with the logarithm of
    its size.  Each round is a few aggregates and joins, written to shared storage.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    now = saved(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "edges")
    mark = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = state
        now = saved(_towards_smallest(_towards_smallest(now, both_ways=True), both_ways=False), "edges")
