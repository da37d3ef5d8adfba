"""Which editions are one work, and which series works belong to.

A title does not identify a book: different authors use the same one.  Editions
of a title that share an author are one work, through any chain of them, so works are the
connected components of a graph over ISBNs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_space, title_form, title_form_sql
from shelfspark.operators.graph import components
from shelfspark.operators.normalize import EDITIONS_SQL
from shelfspark.plans.workspace import saved


def split_titles_by_author(editions: DataFrame) -> DataFrame:
    """``(isbn, title, work_isbn, n_isbns, n_works)`` of the editions with a title and an author.

    ``work_isbn`` is the smallest ISBN of the edition's work, ``n_isbns`` the work's editions and
    ``n_works`` the works under its title.  Every edition is linked with the first one of the same title
    and author only, which connects as much as all pairs would.
    """
    authored = editions.where("title IS NOT NULL AND size(authors) > 0").select("isbn", "title", "authors")
    names = authored.select("isbn", "title", F.explode(F.array_distinct("authors")).alias("author"))
    first = names.groupBy("title", "author").agg(F.min("isbn").alias("first_isbn"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = names.join(first, ["title", "author"]).select("isbn", "first_isbn")
    found = components(links)
    placed = authored.join(found, F.col("isbn") == F.col("node"), "left")
    placed = saved(placed.select("isbn", "title", F.coalesce("component", "isbn").alias("work_isbn")), "works")
    works = placed.groupBy("title", "work_isbn").agg(F.count(F.lit(1)).alias("n_isbns"))
    titles = works.groupBy("title").agg(F.count(F.lit(1)).alias("n_works"))
    sizes = works.join(titles, "title").select("work_isbn", "n_isbns", "n_works")
    return placed.join(sizes, "work_isbn").select("isbn", "title", "work_isbn", "n_isbns", "n_works")


_SERIES = r"\(([^()]+), #([0-9]{1,3})\)\z"


def series_gaps(editions: DataFrame) -> DataFrame:
    """``(series, volumes, missing, n_isbns)`` of every series that titles name as ``(NAME, #N)`` at their end.

    Names compare without regard to case and spacing.  ``missing`` are the numbers from 1 to the greatest volume
    that no edition has.
    """
    form = title_form(F.col("title"))
    named = editions.select(
        strip_space(F.regexp_extract(form, _SERIES, 1)).alias("series"),
        F.regexp_extract(form, _SERIES, 2).try_cast("int").alias("volume"),
    )
    held = named.where("series <> '' AND volume >= 1").groupBy("series").agg(
        F.array_sort(F.collect_set("volume")).alias("volumes"), F.count(F.lit(1)).alias("n_isbns")
    )
    upto = F.sequence(F.lit(1), F.array_max("volumes"))
    return held.select("series", "volumes", F.array_except(upto, "volumes").alias("missing"), "n_isbns")


# DuckDB SQL over the four catalog inputs: works as the sets that a walk along shared authors reaches.
SPLIT_TITLES_SQL = f"""
WITH RECURSIVE editions AS MATERIALIZED ({EDITIONS_SQL}),
names AS (SELECT DISTINCT isbn, title, unnest(authors) AS author FROM editions WHERE title IS NOT NULL),
reached AS (
    SELECT isbn, isbn AS other FROM names
    UNION
    SELECT r.isbn, b.isbn FROM reached r JOIN names a ON r.other = a.isbn JOIN names b ON a.title = b.title AND a.author = b.author
),
works AS (SELECT isbn, min(other) AS work_isbn, count(*) AS n_isbns FROM reached GROUP BY isbn)
SELECT e.isbn, e.title, w.work_isbn, w.n_isbns,
       (SELECT count(DISTINCT v.work_isbn) FROM works v JOIN editions f ON f.isbn = v.isbn WHERE f.title = e.title) AS n_works
FROM editions e JOIN works w ON e.isbn = w.isbn
"""

# DuckDB SQL over the four catalog inputs: series named at the end of titles, their volumes and gaps.
SERIES_GAPS_SQL = rf"""
WITH parts AS (
    SELECT regexp_extract({title_form_sql("title")}, '\(([^()]+), #([0-9]{{1,3}})\)$', ['series', 'volume']) AS p
    FROM ({EDITIONS_SQL})
),
named AS (
    SELECT trim(p.series) AS series, TRY_CAST(p.volume AS INTEGER) AS volume FROM parts WHERE trim(p.series) <> ''
),
held AS (
    SELECT series, list_sort(list(DISTINCT volume)) AS volumes, count(*) AS n_isbns FROM named WHERE volume >= 1 GROUP BY series
)
SELECT series, volumes, [CAST(v AS INTEGER) FOR v IN range(1, list_max(volumes) + 1) IF NOT list_contains(volumes, v)] AS missing, n_isbns
FROM held
"""
