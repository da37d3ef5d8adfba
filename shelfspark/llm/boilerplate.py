"""Removal of boilerplate lines by how common they are on their own site.

A navigation entry or a cookie notice stands on a large part of one site's
pages, however rare it is elsewhere.  For each host the number of pages that
contain a line is divided by the host's pages, and lines above a ratio are cut
from every page of that host.  Pages with equal texts count as one, and so do near copies, which
share most of their text, so that many copies of a document do not make its lines boilerplate.

A host has at most ``lines per page / ratio`` such lines, so they travel as one
short array of hashes per host, and pages are cleaned in place by array
functions.  Line counts are summed before the shuffle: a host with a third of
all pages sends one row per line and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.skew import deal, frequent_keys, repeat
from shelfspark.plans.workspace import saved

_SPACE = " \t\n\r\x0b\x0c"


def line_key(line: Column) -> Column:
    """Identity of a line: a 64-bit hash of its text without outer white space; NULL for a blank line."""
    bare = F.btrim(line, F.lit(_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def _similar_pages(found: Column, size: Column) -> Column:
    """Number of pages that share at least 80% of a page's text: of all lines that hold so much, the least common one's.

    ``found`` lists the page's common lines with the number of ``pages`` and the ``size`` of each, ``size`` is that of all lines.
    """
    add = lambda done, line: F.when(done["size"] >= 0.8 * size, done).otherwise(
        F.struct((done["size"] + line["size"]).alias("size"), line["pages"].alias("pages"))
    )
    none = F.struct(F.lit(0).cast("bigint").alias("size"), F.lit(1).cast("bigint").alias("pages"))
    last = lambda done: F.when(done["size"] >= 0.8 * size, done["pages"]).otherwise(1)
    return F.aggregate(F.sort_array(found, asc=False), none, add, last)


def boilerplate_lines(docs: DataFrame, host: str, ratio: float, min_pages: int) -> DataFrame:
    """Per host with boilerplate: ``_host`` and ``_common``, the keys of its boilerplate lines."""
    measured = F.transform(F.split("text", "\n"), lambda x: F.struct(line_key(x).alias("line"), F.length(F.btrim(x, F.lit(_SPACE))).cast("bigint").alias("size")))
    lines_of = F.array_distinct(F.filter(measured, lambda x: x["line"].isNotNull()))
    pages = docs.select(F.col(host).alias("_host"), F.xxhash64("text").alias("_page"), lines_of.alias("_lines")).distinct()
    pages = saved(pages.withColumn("_size", F.aggregate("_lines", F.lit(0).cast("bigint"), lambda n, x: n + x["size"])), "pages")
    lines = pages.select("_host", "_page", "_size", F.explode("_lines").alias("_at")).select("*", F.xxhash64("_host", "_at.line").alias("_line"))
    often = saved(lines.groupBy("_line").agg(F.count(F.lit(1)).alias("_pages")).where(F.col("_pages") >= min_pages), "common-lines")

    # Pages that are near copies of each other count as one page together.
    frequent = frequent_keys(often, "_line", "_pages")
    shared = deal(lines, frequent, "_line", F.col("_page")).join(repeat(often, frequent, "_line"), ["_line", "_share"])
    found = F.collect_list(F.struct(F.col("_pages").alias("pages"), F.col("_at.size").alias("size"), F.col("_at.line").alias("line")))
    per_page = shared.groupBy("_host", "_page", "_size").agg(found.alias("_found"))
    votes = saved(per_page.withColumn("_vote", 1 / _similar_pages(F.col("_found"), F.col("_size"))), "votes")
    on_pages = votes.select("_host", "_vote", F.explode("_found.line").alias("_line")).groupBy("_host", "_line").agg(F.sum("_vote").alias("_pages"))
    counts = pages.select("_host", F.lit(1.0).alias("_vote")).unionByName(votes.select("_host", (F.col("_vote") - 1).alias("_vote")))
    totals = counts.groupBy(F.col("_host").alias("_site")).agg(F.sum("_vote").alias("_total"))
    # The small margin keeps the verdict when sums are added in another order.
    above = (F.col("_pages") >= min_pages - 1e-6) & (F.col("_pages") > ratio * F.col("_total") + 1e-6)
    common = on_pages.join(totals, F.col("_host").eqNullSafe(F.col("_site"))).where(above)
    return common.groupBy("_host").agg(F.collect_list("_line").alias("_common"))


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = 0.03, min_pages: int = 5) -> DataFrame:
    """``docs`` with ``text`` cleaned, plus ``n_lines`` and ``n_dropped`` (both INT).

    A line goes when it stands on more than ``ratio`` of its host's different pages
    and on at least ``min_pages`` of them; lines compare without outer white space, and
    a page counts once per line, however many copies it has, and near copies count as one page.  Blank lines stay.  A NULL text stays NULL with
    0 lines; NULL is a host of its own.  A page of boilerplate only becomes the
    empty text.  Other columns pass through unchanged, except that columns
    named ``n_lines`` and ``n_dropped`` are replaced.
    """
    common = saved(boilerplate_lines(docs, host, ratio, min_pages), "boilerplate")
    joined = docs.join(common, F.col(host).eqNullSafe(F.col("_host")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(F.col("_common"), line_key(x)), F.lit(False)))
    count = lambda a: F.when(F.col("text").isNull(), 0).otherwise(F.size(a))
    return (
        joined.withColumn("_kept", F.when(F.col("_common").isNull(), lines).otherwise(kept))
        .withColumns({"n_lines": count(lines), "n_dropped": count(lines) - count(F.col("_kept"))})
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .drop("_host", "_common", "_kept")
    )
