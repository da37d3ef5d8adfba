"""Mixing sources to target weights by hash-random prefix cuts.

Every document gets a random key from a hash of its id.  Within a source the
documents are ordered by that key, sizes are summed along the order, and the
mix takes documents until the source's budget is spent exactly: the document
at the cut gives only the words still missing.  A budget above the source's own size repeats
the source in full epochs first.

The order is never one sort per source (see :mod:`shelfspark.llm.prefix`).  The
result depends on ids and sizes alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.prefix import with_sum_before
from shelfspark.plans.workspace import saved
from shelfspark.operators.ordering import with_position

def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` with ``weight``: the given weights, repeated over sources in code-point order, NULL last."""
    placed = with_position(sources, [F.col("source").isNull(), F.col("source")], "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    at = ((F.col("_place") - 1) % len(weights)).cast("int")
    return placed.withColumn("weight", F.get(cycle, at)).drop("_place")


def budgets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Word budget (``target``) of each source.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  The sources
    share ``share`` times all words by weight.  A target stops at ``max_epochs``
    times its source's size and the rest is shared again by weight, until no
    target is above its limit.  Each sharing is one aggregate over the sources.
    """
    limit = F.col("source_size") * max_epochs
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        full = limit <= F.col("weight") * level
        row = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if not row["weight"]:
            return sources.withColumn("target", limit.cast("double"))
        raised = (total - row["spent"]) / row["weight"]
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        level = raised


def mix(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float = 2.0) -> DataFrame:
    """How many words the mix takes from each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (BIGINT words, no NULL);
    other columns are ignored.  Returns ``doc_id, source, size, source_size,
    target, taken``, one row per input row.  Documents without words give 0.
    Rows that share an id are separate documents next to each other in the
    order.  NULL is a source of its own.  An empty table gives an empty result.
    """
    docs = saved(sizes.select("doc_id", "source", "size"), "sizes")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = saved(cyclic_weights(totals, weights), "sources")
    sources = saved(budgets(weighted, share, max_epochs), "budgets").withColumnRenamed("source", "_name")

    placed = with_sum_before(docs, "source", F.col("size"), ["doc_id"], "_before")
    rows = placed.join(sources, F.col("source").eqNullSafe(F.col("_name")))
    words = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def repeats(taken: Column, size: Column) -> Column:
    """How often a document stands in the mixed corpus: once for each started pass over its text."""
    return F.when(size > 0, F.ceil(taken / size)).otherwise(0).cast("int")
