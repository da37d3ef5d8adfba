"""Reusable relational building blocks for the catalog questions.

Each helper is a DataFrame-to-DataFrame function over column names.  The
"best row" helpers are global aggregates rather than sorts: ``min_by`` over a
composite key is combined map-side, so they cost one row per task, always
return exactly one row (NULL values and zero counts on empty input), and
never move a whole table to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def best_row(df: DataFrame, order: Sequence[Column], values: Sequence[str], defaults: dict[str, Column] | None = None) -> DataFrame:
    """The one row of ``df`` smallest by ``order``, as one row holding ``values``.

    Empty input gives one row of NULLs, with ``defaults`` applied.
    """
    defaults = defaults or {}
    best = df.agg(F.min_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_best"))
    cols = []
    for v in values:
        c = F.col(f"_best.{v}")
        if v in defaults:
            c = F.coalesce(c, defaults[v])
        cols.append(c.alias(v))
    return best.select(*cols)


def top_count(counts: DataFrame, key: str, n: str = "n", ascending_key: bool = True) -> DataFrame:
    """The key with the greatest count, ties to the smallest key; NULL and 0 when empty."""
    key_order = F.col(key) if ascending_key else -F.col(key)
    return best_row(counts, [-F.col(n), key_order], [key, n], {n: F.lit(0).cast("bigint")})


def frequency(df: DataFrame, *keys: str, n: str = "n") -> DataFrame:
    """Row count per non-NULL key combination."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def exact_median(col: str) -> Column:
    """Exact median, the mean of the two middle values for an even count.

    Spark keeps one counter per distinct value, merged map-side; this suits
    measures with a bounded set of values such as page counts.
    """
    return F.percentile(F.col(col).cast("double"), F.lit(0.5))


def nth_in_group(df: DataFrame, group: str, order: Sequence[Column], n: int) -> DataFrame:
    """The ``n``-th row of each group in ``order``; groups with fewer rows give none.

    Spark plans a partial top-``n`` before the shuffle (WindowGroupLimit), so
    each task sends at most ``n`` rows per group however hot the group is.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return ranked.filter(F.col("_rn") == n).drop("_rn")


def sort_key(date: str = "publish_date", tiebreak: str = "seq") -> list[Column]:
    """Publication order: date ascending with NULL dates last, then ``tiebreak``."""
    return [F.col(date).asc_nulls_last(), F.col(tiebreak).asc()]
