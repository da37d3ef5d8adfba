"""The catalog questions, each a function of the edition table.

An *edition* is one row of the edition table (one ISBN).  A *book* is a
distinct non-NULL title, compared exactly.  Unless a function says so,
counts are per edition, names are compared as exact strings, and ties go to
the smallest key in code-point order.

Single-row answers are global aggregates (``min_by`` over a composite order,
combined map-side); values such as "the top author" feed later steps as
scalar subqueries, which Spark runs once and broadcasts as a literal.  Array
columns are exploded only after selecting the few columns a question needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import dates as D
from shelfspark.functions.text import (
    clean_publisher,
    clean_publisher_sql,
    edition_text,
    strip_space,
    text_words,
    text_words_sql,
    title_form,
    title_form_sql,
)
from shelfspark.operators.normalize import EDITION_ROWS_SQL, EDITIONS_SQL
from shelfspark.operators.ordering import with_position
from shelfspark.operators.relational import best_row, exact_median, frequency, nth_in_group, top_count

_DAY_OR_MONTH = ("day", "month")


def _titled(editions: DataFrame) -> DataFrame:
    return editions.filter(F.col("title").isNotNull())


# --- titles -----------------------------------------------------------------


def distinct_titles(editions: DataFrame) -> DataFrame:
    return editions.agg(F.count_distinct("title").alias("n_titles"))


def title_isbn_counts(editions: DataFrame) -> DataFrame:
    return frequency(editions, "title", n="n_isbns")


def top_title_by_isbns(editions: DataFrame) -> DataFrame:
    return top_count(title_isbn_counts(editions), "title", n="n_isbns")


def count_missing_goodreads(editions: DataFrame) -> DataFrame:
    return editions.agg(F.count_if(F.size("goodreads_ids") == 0).alias("n_editions"))


def count_multi_author(editions: DataFrame) -> DataFrame:
    return editions.agg(F.count_if(F.size("authors") > 1).alias("n_editions"))


def titles_missing_goodreads(editions: DataFrame) -> DataFrame:
    per_title = _titled(editions).groupBy("title").agg(F.bool_and(F.size("goodreads_ids") == 0).alias("none"))
    return per_title.agg(F.count_if("none").alias("n_titles"))


def titles_multi_author(editions: DataFrame) -> DataFrame:
    per_title = _titled(editions).groupBy("title").agg(F.bool_or(F.size("authors") > 1).alias("multi"))
    return per_title.agg(F.count_if("multi").alias("n_titles"))


def title_variants(editions: DataFrame) -> DataFrame:
    """Titles equal up to letter case and white space, with their raw spellings."""
    forms = _titled(editions).select(title_form(F.col("title")).alias("form"), "title")
    grouped = forms.groupBy("form").agg(
        F.array_sort(F.collect_set("title")).alias("raw_titles"), F.count(F.lit(1)).alias("n_isbns")
    )
    out = grouped.select("form", F.size("raw_titles").cast("bigint").alias("n_raw"), "raw_titles", "n_isbns")
    return out.filter(F.col("n_raw") >= 2)


def books_by_title(editions: DataFrame) -> DataFrame:
    """One row per book: editions, first and last publish date, authors, any Goodreads id."""
    titled = _titled(editions)
    base = titled.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_isbns"),
        F.min("publish_date").alias("first_date"),
        F.max("publish_date").alias("last_date"),
        F.bool_or(F.size("goodreads_ids") > 0).alias("has_goodreads"),
    )
    names = titled.select("title", F.explode("authors").alias("author")).groupBy("title").agg(
        F.array_sort(F.collect_set("author")).alias("authors")
    )
    joined = base.join(names, "title", "left")
    return joined.select(
        "title",
        "n_isbns",
        "first_date",
        "last_date",
        F.coalesce("authors", F.array().cast("array<string>")).alias("authors"),
        "has_goodreads",
    )


def latest_title(editions: DataFrame) -> DataFrame:
    firsts = _titled(editions).filter(F.col("publish_date").isNotNull()).groupBy("title").agg(
        F.min("publish_date").alias("first_date")
    )
    return best_row(firsts, [F.date_diff(F.lit("1970-01-01").cast("date"), F.col("first_date")), F.col("title")], ["title", "first_date"])


# --- pages ------------------------------------------------------------------


def median_pages(editions: DataFrame) -> DataFrame:
    return editions.agg(exact_median("number_of_pages").alias("median_pages"))


def median_pages_by_title(editions: DataFrame) -> DataFrame:
    per_title = (
        _titled(editions)
        .filter(F.col("number_of_pages").isNotNull())
        .groupBy("title")
        .agg(exact_median("number_of_pages").alias("m"))
    )
    return per_title.agg(exact_median("m").alias("median_pages"))


# --- dates ------------------------------------------------------------------


def _month_counts(dated: DataFrame, date: str = "publish_date") -> DataFrame:
    return dated.groupBy(F.month(date).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def _top_month(counts: DataFrame) -> DataFrame:
    best = best_row(counts, [-F.col("n"), F.col("month")], ["month", "n"], {"n": F.lit(0).cast("bigint")})
    return best.select(D.month_name(F.col("month")).alias("month_name"), "n")


def _known_to_month(editions: DataFrame) -> DataFrame:
    return editions.filter(F.col("publish_date").isNotNull() & F.col("publish_precision").isin(*_DAY_OR_MONTH))


def monthly_edition_counts(editions: DataFrame) -> DataFrame:
    counts = _month_counts(_known_to_month(editions))
    return counts.select("month", D.month_name(F.col("month")).alias("month_name"), "n")


def top_publish_month(editions: DataFrame) -> DataFrame:
    return _top_month(_month_counts(_known_to_month(editions)))


def top_publish_month_by_title(editions: DataFrame) -> DataFrame:
    firsts = _titled(_known_to_month(editions)).groupBy("title").agg(F.min("publish_date").alias("publish_date"))
    return _top_month(_month_counts(firsts))


def latest_edition(editions: DataFrame) -> DataFrame:
    dated = editions.filter(F.col("publish_date").isNotNull())
    order = [F.date_diff(F.lit("1970-01-01").cast("date"), F.col("publish_date")), F.col("seq")]
    return best_row(dated, order, ["title", "publish_date"])


def yearly_publication_counts(editions: DataFrame) -> DataFrame:
    dated = editions.filter(F.col("publish_date").isNotNull())
    return dated.groupBy(F.year("publish_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_editions"), F.count_distinct("title").alias("n_titles")
    )


def update_year_counts(editions: DataFrame) -> DataFrame:
    stamped = editions.filter(F.col("last_modified").isNotNull())
    return stamped.groupBy(F.year("last_modified").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def top_update_year(editions: DataFrame) -> DataFrame:
    counts = update_year_counts(editions)
    return best_row(counts, [-F.col("n"), F.col("year")], ["year", "n"], {"n": F.lit(0).cast("bigint")})


def latest_update_year(editions: DataFrame) -> DataFrame:
    return editions.agg(F.year(F.max("last_modified")).alias("year"))


# --- dates parsed with the first date's format -------------------------------


def first_format_dates(editions: DataFrame) -> DataFrame:
    """``(isbn, seq, title, publish_date, publish_precision)`` with one pattern for all dates.

    The pattern is the one that gives the first raw date in list order that is not
    blank.  When that date gives no pattern (see :func:`~shelfspark.functions.dates.shared_format`),
    every date is parsed by itself.
    """
    candidates = D.with_date_candidates(editions, "publish_date_raw", "_pd")
    with_raw = candidates.filter(F.coalesce(strip_space(F.col("publish_date_raw")) != "", F.lit(False)))
    first = best_row(with_raw.select("seq", D.shared_format("_pd").alias("index")), [F.col("seq")], ["index"])
    index = first.select("index").scalar()
    either = F.when(index.isNull(), D.parsed_date("_pd")).otherwise(D.parsed_with_pattern("_pd", index))
    parsed = candidates.withColumn("_parsed", either)
    return parsed.select(
        "isbn", "seq", "title", F.col("_parsed.date").alias("publish_date"), F.col("_parsed.precision").alias("publish_precision")
    )


def latest_edition_first_format(editions: DataFrame) -> DataFrame:
    return latest_edition(first_format_dates(editions))


def top_publish_month_first_format(editions: DataFrame) -> DataFrame:
    dated = first_format_dates(editions).filter(F.col("publish_date").isNotNull())
    return _top_month(_month_counts(dated))


# --- publishers -------------------------------------------------------------


def _publisher_entries(editions: DataFrame, *cols: str) -> DataFrame:
    """One row per publishers element, with its cleaned name."""
    exploded = editions.select(*cols, F.explode("publishers").alias("raw"))
    return exploded.withColumn("publisher", clean_publisher(F.col("raw")))


def clean_publisher_names(editions: DataFrame) -> DataFrame:
    raws = editions.select(F.explode("publishers").alias("raw")).distinct()
    return raws.select("raw", clean_publisher(F.col("raw")).alias("clean"))


def publisher_counts(editions: DataFrame) -> DataFrame:
    entries = _publisher_entries(editions)
    return entries.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))


def publisher_title_counts(editions: DataFrame) -> DataFrame:
    pairs = _publisher_entries(_titled(editions), "title").select("publisher", "title").distinct()
    return pairs.groupBy("publisher").agg(F.count(F.lit(1)).alias("n_titles"))


def publisher_name_variants(editions: DataFrame) -> DataFrame:
    cleaned = clean_publisher_names(editions)
    return cleaned.groupBy(F.col("clean").alias("publisher")).agg(
        F.count(F.lit(1)).alias("n_raw"), F.array_sort(F.collect_list("raw")).alias("raw_names")
    )


def publisher_profile(editions: DataFrame) -> DataFrame:
    """Per cleaned publisher: entries, editions, titles, median pages, date range."""
    entries = _publisher_entries(editions, "isbn", "title", "number_of_pages", "publish_date")
    n_entries = entries.groupBy("publisher").agg(F.count(F.lit(1)).alias("n_entries"))
    per_edition = entries.select("publisher", "isbn", "title", "number_of_pages", "publish_date").dropDuplicates(
        ["publisher", "isbn"]
    )
    stats = per_edition.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_editions"),
        exact_median("number_of_pages").alias("median_pages"),
        F.min("publish_date").alias("first_date"),
        F.max("publish_date").alias("last_date"),
    )
    titles = (
        per_edition.filter(F.col("title").isNotNull())
        .select("publisher", "title")
        .distinct()
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    joined = n_entries.join(stats, "publisher").join(titles, "publisher", "left")
    return joined.select(
        "publisher",
        "n_entries",
        "n_editions",
        F.coalesce("n_titles", F.lit(0).cast("bigint")).alias("n_titles"),
        "median_pages",
        "first_date",
        "last_date",
    )


# --- authors ----------------------------------------------------------------


def _author_editions(editions: DataFrame, *cols: str) -> DataFrame:
    """One row per (author, edition); a name listed twice on an edition counts once."""
    return editions.select(*cols, F.explode(F.array_distinct("authors")).alias("author"))


def author_title_counts(editions: DataFrame) -> DataFrame:
    rows = _author_editions(editions, "isbn", "title")
    n_editions = rows.groupBy("author").agg(F.count(F.lit(1)).alias("n_editions"))
    n_titles = (
        rows.filter(F.col("title").isNotNull())
        .select("author", "title")
        .distinct()
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("n_titles"))
    )
    joined = n_editions.join(n_titles, "author", "left")
    return joined.select(
        "author", F.coalesce("n_titles", F.lit(0).cast("bigint")).alias("n_titles"), "n_editions"
    )


def top_author(editions: DataFrame) -> DataFrame:
    """One row: the author with the most distinct titles, ties to the smallest name."""
    counts = author_title_counts(editions)
    return best_row(counts, [-F.col("n_titles"), F.col("author")], ["author"])


def editions_of_author(editions: DataFrame, author: Column) -> DataFrame:
    return editions.filter(F.array_contains("authors", author))


def second_edition_of_top_author(editions: DataFrame) -> DataFrame:
    top = top_author(editions)
    name = top.select("author").scalar()
    rows = editions_of_author(editions, name).select(name.alias("author"), "seq", "title", "publish_date")
    second = nth_in_group(rows, "author", [F.col("publish_date").asc_nulls_last(), F.col("seq")], 2)
    return top.join(second.select("author", "title"), "author", "left").select("author", "title")


def second_title_of_top_author(editions: DataFrame) -> DataFrame:
    top = top_author(editions)
    name = top.select("author").scalar()
    titles = (
        _titled(editions_of_author(editions, name))
        .groupBy("title")
        .agg(F.min("publish_date").alias("first_date"))
        .withColumn("author", name)
    )
    second = nth_in_group(titles, "author", [F.col("first_date").asc_nulls_last(), F.col("title")], 2)
    return top.join(second.select("author", "title"), "author", "left").select("author", "title")


def editions_of_top_author(editions: DataFrame) -> DataFrame:
    name = top_author(editions).select("author").scalar()
    rows = editions_of_author(editions, name).select("isbn", "seq", "title", "publish_date")
    numbered = with_position(rows, [F.col("publish_date").asc_nulls_last(), F.col("seq").asc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "isbn", "title", "publish_date")


def author_second_editions(editions: DataFrame) -> DataFrame:
    rows = _author_editions(editions, "isbn", "seq", "title", "publish_date")
    second = nth_in_group(rows, "author", [F.col("publish_date").asc_nulls_last(), F.col("seq")], 2)
    return second.select("author", "isbn", "title", "publish_date")


def author_profile(editions: DataFrame) -> DataFrame:
    rows = _author_editions(editions, "title", "publish_date", "publishers")
    per_title = rows.groupBy("author", "title").agg(
        F.count(F.lit(1)).alias("n"), F.min("publish_date").alias("first"), F.max("publish_date").alias("last")
    )
    base = per_title.groupBy("author").agg(
        F.sum("n").alias("n_editions"),
        F.count("title").alias("n_titles"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    publishers = (
        rows.select("author", F.explode("publishers").alias("publisher")).distinct().groupBy("author")
        .agg(F.count(F.lit(1)).alias("n_publishers"))
    )
    return base.join(publishers, "author", "left").select(
        "author",
        "n_editions",
        "n_titles",
        F.coalesce("n_publishers", F.lit(0).cast("bigint")).alias("n_publishers"),
        "first_date",
        "last_date",
    )


# --- publisher and author pairs ----------------------------------------------


def _pairs(editions: DataFrame, *cols: str) -> DataFrame:
    with_pub = editions.select(*cols, F.explode("publishers").alias("publisher"), "authors")
    return with_pub.select(*cols, "publisher", F.explode("authors").alias("author"))


def publisher_author_pair_counts(editions: DataFrame) -> DataFrame:
    return _pairs(editions).groupBy("publisher", "author").agg(F.count(F.lit(1)).alias("n"))


def top_publisher_author_pair(editions: DataFrame) -> DataFrame:
    counts = publisher_author_pair_counts(editions)
    return best_row(
        counts, [-F.col("n"), F.col("publisher"), F.col("author")], ["publisher", "author", "n"], {"n": F.lit(0).cast("bigint")}
    )


def top_pair_by_titles(editions: DataFrame) -> DataFrame:
    triples = _pairs(_titled(editions), "title").distinct()
    counts = triples.groupBy("publisher", "author").agg(F.count(F.lit(1)).alias("n"))
    return best_row(
        counts, [-F.col("n"), F.col("publisher"), F.col("author")], ["publisher", "author", "n"], {"n": F.lit(0).cast("bigint")}
    )


# --- words ------------------------------------------------------------------


def _with_words(editions: DataFrame, *cols: str) -> DataFrame:
    words = text_words(edition_text(F.col("description"), F.col("first_sentence")))
    return editions.select(*cols, words.alias("words"))


def edition_word_counts(editions: DataFrame) -> DataFrame:
    exploded = _with_words(editions, "isbn").select("isbn", F.explode("words").alias("word"))
    return exploded.groupBy("isbn", "word").agg(F.count(F.lit(1)).alias("n"))


def _longest(editions: DataFrame) -> tuple[DataFrame, Column]:
    """Editions whose longest word has the global longest length, and that length."""
    with_len = _with_words(editions, "title").withColumn(
        "max_len", F.coalesce(F.array_max(F.transform("words", lambda w: F.length(w))), F.lit(0))
    )
    length = with_len.agg(F.coalesce(F.max("max_len"), F.lit(0)).alias("length")).select("length").scalar()
    holders = with_len.filter((F.col("max_len") == length) & (length > 0)).select(
        "title", F.filter("words", lambda w: F.length(w) == F.col("max_len")).alias("longest")
    )
    return holders, length


def longest_words(editions: DataFrame) -> DataFrame:
    holders, length = _longest(editions)
    exploded = holders.select("title", F.explode(F.array_distinct("longest")).alias("word"))
    found = exploded.agg(F.array_sort(F.collect_set("word")).alias("words"), F.min("title").alias("title"))
    return found.select(length.cast("int").alias("length"), "words", "title")


def longest_word_matches(editions: DataFrame) -> DataFrame:
    holders, length = _longest(editions)
    matches = _titled(holders).select("title", F.explode("longest").alias("word")).distinct()
    return matches.select("word", "title", length.cast("int").alias("length"))


# --- rankings ---------------------------------------------------------------


def top_authors_by_titles(editions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most distinct titles, ranked from 1; ties to the smallest name.

    The ordered limit is planned as a top-``k`` per task and one merge of at
    most ``k`` rows per task, so the ranking step never holds more than that.
    """
    order = [F.col("n_titles").desc(), F.col("author").asc()]
    top = author_title_counts(editions).select("author", "n_titles").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "author", "n_titles")


def publisher_yearly_counts(editions: DataFrame) -> DataFrame:
    """Dated editions per cleaned publisher name and calendar year of publication.

    An edition listing two raw names that clean to the same name counts once
    for it.  Pairs are deduplicated before the count, so the shuffle spreads
    over (name, edition) pairs even when one publisher holds most entries.
    """
    dated = editions.filter(F.col("publish_date").isNotNull())
    entries = _publisher_entries(dated, "isbn", "publish_date")
    pairs = entries.select("publisher", F.year("publish_date").alias("year"), "isbn").distinct()
    return pairs.groupBy("publisher", "year").agg(F.count(F.lit(1)).alias("n_editions"))


# --- coverage ---------------------------------------------------------------

COVERAGE_FIELDS = (
    "title",
    "authors",
    "publishers",
    "publish_date",
    "number_of_pages",
    "goodreads_ids",
    "last_modified",
    "description",
    "first_sentence",
)


def field_coverage(editions: DataFrame) -> DataFrame:
    """How many editions carry a value in each catalog field."""

    def text_set(c: str) -> Column:
        return F.coalesce(F.col(c) != "", F.lit(False))

    tests = {
        "title": text_set("title"),
        "authors": F.size("authors") > 0,
        "publishers": F.size("publishers") > 0,
        "publish_date": F.col("publish_date").isNotNull(),
        "number_of_pages": F.col("number_of_pages").isNotNull(),
        "goodreads_ids": F.size("goodreads_ids") > 0,
        "last_modified": F.col("last_modified").isNotNull(),
        "description": text_set("description"),
        "first_sentence": text_set("first_sentence"),
    }
    counts = editions.agg(
        F.count(F.lit(1)).alias("n_editions"), *[F.count_if(tests[f]).alias(f) for f in COVERAGE_FIELDS]
    )
    stacked = counts.select(
        "n_editions",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n_set")) for f in COVERAGE_FIELDS])).alias("c"),
    )
    return stacked.select("c.field", "c.n_set", "n_editions")


# --- estimates --------------------------------------------------------------


def approx_distinct_titles(editions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct titles (standard error ``relative_sd``)."""
    return editions.agg(F.approx_count_distinct("title", relative_sd).cast("double").alias("n_titles_estimate"))


def approx_median_pages(editions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style estimate; the rank error is at most ``1/accuracy`` of the count."""
    return editions.agg(
        F.percentile_approx("number_of_pages", 0.5, accuracy).cast("double").alias("median_pages_estimate")
    )


def approx_publisher_counts(editions: DataFrame, support: float = 0.0075) -> DataFrame:
    """Cleaned publisher names holding at least ``support`` of all entries, with their counts.

    Counts are exact: a map-side-combined count per name is as cheap as a
    sketch here, and the threshold sits between the names that must appear
    and those that must not.
    """
    counts = publisher_counts(editions)
    total = counts.agg(F.sum("n").alias("total")).select("total").scalar()
    return counts.filter(F.col("n") >= total * F.lit(support)).select("publisher", F.col("n").cast("double").alias("n_estimate"))


# --- reference SQL ------------------------------------------------------------
# DuckDB statements over the four catalog inputs, each stating what one question
# returns; they read the edition table as ``editions``.


def on_editions(body: str, more: str = "") -> str:
    """DuckDB SQL: ``body`` over the edition table built from the catalog inputs.

    ``more`` holds further WITH clause items that may read ``editions``.
    """
    extra = f",\n{more}" if more else ""
    return f"WITH editions AS ({EDITIONS_SQL}){extra}\n{body}"


def _single_row(best: str, columns: str) -> str:
    """One row from ``best`` (at most one row), all NULL when it is empty."""
    return f"SELECT {columns} FROM (SELECT 1) one LEFT JOIN ({best}) best ON true"


DISTINCT_TITLES_SQL = on_editions("SELECT count(DISTINCT title) AS n_titles FROM editions")

TITLE_ISBN_COUNTS_SQL = on_editions(
    "SELECT title, count(*) AS n_isbns FROM editions WHERE title IS NOT NULL GROUP BY title"
)

TOP_TITLE_BY_ISBNS_SQL = on_editions(
    _single_row(
        "SELECT title, count(*) AS n FROM editions WHERE title IS NOT NULL GROUP BY title ORDER BY n DESC, title LIMIT 1",
        "best.title, coalesce(best.n, 0) AS n_isbns",
    )
)

COUNT_MISSING_GOODREADS_SQL = on_editions(
    "SELECT count(*) FILTER (WHERE len(goodreads_ids) = 0) AS n_editions FROM editions"
)

COUNT_MULTI_AUTHOR_SQL = on_editions("SELECT count(*) FILTER (WHERE len(authors) > 1) AS n_editions FROM editions")

TITLES_MISSING_GOODREADS_SQL = on_editions(
    """SELECT count(*) AS n_titles FROM (
    SELECT title FROM editions WHERE title IS NOT NULL GROUP BY title HAVING bool_and(len(goodreads_ids) = 0))"""
)

TITLES_MULTI_AUTHOR_SQL = on_editions(
    """SELECT count(*) AS n_titles FROM (
    SELECT title FROM editions WHERE title IS NOT NULL GROUP BY title HAVING bool_or(len(authors) > 1))"""
)

MEDIAN_PAGES_SQL = on_editions("SELECT median(CAST(number_of_pages AS DOUBLE)) AS median_pages FROM editions")

LATEST_EDITION_SQL = on_editions(
    _single_row(
        "SELECT title, publish_date FROM editions WHERE publish_date IS NOT NULL ORDER BY publish_date DESC, seq LIMIT 1",
        "best.title, best.publish_date",
    )
)

YEARLY_PUBLICATION_COUNTS_SQL = on_editions(
    """SELECT CAST(year(publish_date) AS INTEGER) AS year, count(*) AS n_editions, count(DISTINCT title) AS n_titles
FROM editions WHERE publish_date IS NOT NULL GROUP BY 1"""
)

MONTHLY_EDITION_COUNTS_SQL = on_editions(
    """SELECT CAST(month(publish_date) AS INTEGER) AS month, monthname(publish_date) AS month_name, count(*) AS n
FROM editions WHERE publish_precision IN ('day', 'month') GROUP BY 1, 2"""
)

UPDATE_YEAR_COUNTS_SQL = on_editions(
    """SELECT CAST(year(last_modified) AS INTEGER) AS year, count(*) AS n
FROM editions WHERE last_modified IS NOT NULL GROUP BY 1"""
)

TOP_UPDATE_YEAR_SQL = on_editions(
    _single_row(
        """SELECT CAST(year(last_modified) AS INTEGER) AS year, count(*) AS n
FROM editions WHERE last_modified IS NOT NULL GROUP BY 1 ORDER BY n DESC, year LIMIT 1""",
        "best.year, coalesce(best.n, 0) AS n",
    )
)

LATEST_UPDATE_YEAR_SQL = on_editions("SELECT CAST(year(max(last_modified)) AS INTEGER) AS year FROM editions")

MEDIAN_PAGES_BY_TITLE_SQL = on_editions(
    """SELECT median(title_median) AS median_pages FROM (
    SELECT title, median(CAST(number_of_pages AS DOUBLE)) AS title_median
    FROM editions WHERE title IS NOT NULL AND number_of_pages IS NOT NULL GROUP BY title)"""
)

_MONTH_NAME_SQL = "monthname(make_date(2000, best.month, 1)) AS month_name, coalesce(best.n, 0) AS n"

TOP_PUBLISH_MONTH_SQL = on_editions(
    _single_row(
        """SELECT month(publish_date) AS month, count(*) AS n
FROM editions WHERE publish_precision IN ('day', 'month') GROUP BY 1 ORDER BY n DESC, month LIMIT 1""",
        _MONTH_NAME_SQL,
    )
)

TOP_PUBLISH_MONTH_BY_TITLE_SQL = on_editions(
    _single_row(
        """SELECT month(first_date) AS month, count(*) AS n FROM (
    SELECT title, min(publish_date) AS first_date FROM editions
    WHERE title IS NOT NULL AND publish_precision IN ('day', 'month') GROUP BY title)
GROUP BY 1 ORDER BY n DESC, month LIMIT 1""",
        _MONTH_NAME_SQL,
    )
)

LATEST_TITLE_SQL = on_editions(
    _single_row(
        """SELECT title, min(publish_date) AS first_date FROM editions
WHERE title IS NOT NULL AND publish_date IS NOT NULL GROUP BY title ORDER BY first_date DESC, title LIMIT 1""",
        "best.title, best.first_date",
    )
)

BOOKS_BY_TITLE_SQL = on_editions(
    """SELECT title, count(*) AS n_isbns, min(publish_date) AS first_date, max(publish_date) AS last_date,
       list_sort(list_distinct(flatten(list(authors)))) AS authors,
       bool_or(len(goodreads_ids) > 0) AS has_goodreads
FROM editions WHERE title IS NOT NULL GROUP BY title"""
)

FIELD_COVERAGE_SQL = on_editions(
    """SELECT field, n_set, n_editions FROM (
    SELECT count(*) AS n_editions,
           count(*) FILTER (WHERE title <> '') AS title,
           count(*) FILTER (WHERE len(authors) > 0) AS authors,
           count(*) FILTER (WHERE len(publishers) > 0) AS publishers,
           count(publish_date) AS publish_date,
           count(number_of_pages) AS number_of_pages,
           count(*) FILTER (WHERE len(goodreads_ids) > 0) AS goodreads_ids,
           count(last_modified) AS last_modified,
           count(*) FILTER (WHERE description <> '') AS description,
           count(*) FILTER (WHERE first_sentence <> '') AS first_sentence
    FROM editions)
UNPIVOT (n_set FOR field IN (title, authors, publishers, publish_date, number_of_pages, goodreads_ids,
                             last_modified, description, first_sentence))"""
)

_PAIRS_SQL = """SELECT publisher, unnest(authors) AS author FROM (
    SELECT unnest(publishers) AS publisher, authors FROM editions)"""

PUBLISHER_AUTHOR_PAIR_COUNTS_SQL = on_editions(
    f"SELECT publisher, author, count(*) AS n FROM ({_PAIRS_SQL}) GROUP BY publisher, author"
)

TOP_PUBLISHER_AUTHOR_PAIR_SQL = on_editions(
    _single_row(
        f"""SELECT publisher, author, count(*) AS n FROM ({_PAIRS_SQL})
GROUP BY publisher, author ORDER BY n DESC, publisher, author LIMIT 1""",
        "best.publisher, best.author, coalesce(best.n, 0) AS n",
    )
)

# Each (edition, author name) once, for the author questions.
_AUTHOR_EDITIONS_SQL = """author_editions AS (
    SELECT DISTINCT isbn, seq, title, publish_date, author FROM (
        SELECT isbn, seq, title, publish_date, unnest(authors) AS author FROM editions)
),
top_author AS (
    SELECT author FROM author_editions GROUP BY author ORDER BY count(DISTINCT title) DESC, author LIMIT 1
),
top_editions AS (
    SELECT row_number() OVER (ORDER BY publish_date ASC NULLS LAST, seq) AS position, isbn, title, publish_date
    FROM author_editions WHERE author = (SELECT author FROM top_author)
)"""


def _on_author_editions(body: str) -> str:
    return on_editions(body, _AUTHOR_EDITIONS_SQL)


AUTHOR_TITLE_COUNTS_SQL = _on_author_editions(
    "SELECT author, count(DISTINCT title) AS n_titles, count(*) AS n_editions FROM author_editions GROUP BY author"
)

SECOND_EDITION_OF_TOP_AUTHOR_SQL = _on_author_editions(
    """SELECT t.author, s.title FROM (SELECT 1) one
LEFT JOIN top_author t ON true
LEFT JOIN (SELECT title FROM top_editions WHERE position = 2) s ON true"""
)

SECOND_TITLE_OF_TOP_AUTHOR_SQL = _on_author_editions(
    """SELECT t.author, s.title FROM (SELECT 1) one
LEFT JOIN top_author t ON true
LEFT JOIN (
    SELECT title FROM (SELECT title, min(publish_date) AS first_date FROM top_editions
                       WHERE title IS NOT NULL GROUP BY title)
    ORDER BY first_date ASC NULLS LAST, title LIMIT 1 OFFSET 1) s ON true"""
)

EDITIONS_OF_TOP_AUTHOR_SQL = _on_author_editions(
    "SELECT CAST(position AS INTEGER) AS position, isbn, title, publish_date FROM top_editions"
)

AUTHOR_SECOND_EDITIONS_SQL = _on_author_editions(
    """SELECT author, isbn, title, publish_date FROM author_editions
QUALIFY row_number() OVER (PARTITION BY author ORDER BY publish_date ASC NULLS LAST, seq) = 2"""
)

TOP_PAIR_BY_TITLES_SQL = on_editions(
    _single_row(
        """SELECT publisher, author, count(DISTINCT title) AS n FROM (
    SELECT title, publisher, unnest(authors) AS author FROM (
        SELECT title, unnest(publishers) AS publisher, authors FROM editions WHERE title IS NOT NULL))
GROUP BY publisher, author ORDER BY n DESC, publisher, author LIMIT 1""",
        "best.publisher, best.author, coalesce(best.n, 0) AS n",
    )
)

_PUBLISHER_ENTRIES_SQL = f"""publisher_entries AS (
    SELECT isbn, title, number_of_pages, publish_date, raw, {clean_publisher_sql("raw")} AS publisher FROM (
        SELECT isbn, title, number_of_pages, publish_date, unnest(publishers) AS raw FROM editions)
),
raw_publishers AS (
    SELECT raw, {clean_publisher_sql("raw")} AS clean FROM (SELECT DISTINCT unnest(publishers) AS raw FROM editions)
)"""


def _on_publisher_entries(body: str) -> str:
    return on_editions(body, _PUBLISHER_ENTRIES_SQL)


CLEAN_PUBLISHER_NAMES_SQL = _on_publisher_entries("SELECT raw, clean FROM raw_publishers")

PUBLISHER_COUNTS_SQL = _on_publisher_entries(
    "SELECT publisher, count(*) AS n FROM publisher_entries GROUP BY publisher"
)

PUBLISHER_TITLE_COUNTS_SQL = _on_publisher_entries(
    """SELECT publisher, count(DISTINCT title) AS n_titles
FROM publisher_entries WHERE title IS NOT NULL GROUP BY publisher"""
)

PUBLISHER_NAME_VARIANTS_SQL = _on_publisher_entries(
    "SELECT clean AS publisher, count(*) AS n_raw, list_sort(list(raw)) AS raw_names FROM raw_publishers GROUP BY clean"
)

PUBLISHER_PROFILE_SQL = _on_publisher_entries(
    """SELECT c.publisher, c.n_entries, p.n_editions, p.n_titles, p.median_pages, p.first_date, p.last_date
FROM (SELECT publisher, count(*) AS n_entries FROM publisher_entries GROUP BY publisher) c
JOIN (
    SELECT publisher, count(*) AS n_editions, count(DISTINCT title) AS n_titles,
           median(CAST(number_of_pages AS DOUBLE)) AS median_pages,
           min(publish_date) AS first_date, max(publish_date) AS last_date
    FROM (SELECT DISTINCT publisher, isbn, title, number_of_pages, publish_date FROM publisher_entries)
    GROUP BY publisher
) p ON c.publisher = p.publisher"""
)

TITLE_VARIANTS_SQL = on_editions(
    f"""SELECT form, count(DISTINCT title) AS n_raw, list_sort(list(DISTINCT title)) AS raw_titles, count(*) AS n_isbns
FROM (SELECT {title_form_sql("title")} AS form, title FROM editions WHERE title IS NOT NULL)
GROUP BY form HAVING count(DISTINCT title) >= 2"""
)

_EDITION_WORDS_SQL = f"""edition_words AS (
    SELECT isbn, title, unnest(words) AS word FROM (
        SELECT isbn, title,
               {text_words_sql("coalesce(description, '') || ' ' || coalesce(first_sentence, '')")} AS words
        FROM editions)
),
longest_length AS (SELECT coalesce(max(length(word)), 0) AS length FROM edition_words),
longest_matches AS (
    SELECT DISTINCT word, title FROM edition_words
    WHERE length(word) = (SELECT length FROM longest_length) AND length(word) > 0
)"""

EDITION_WORD_COUNTS_SQL = on_editions(
    "SELECT isbn, word, count(*) AS n FROM edition_words GROUP BY isbn, word", _EDITION_WORDS_SQL
)

LONGEST_WORDS_SQL = on_editions(
    """SELECT CAST(length AS INTEGER) AS length,
       coalesce((SELECT list_sort(list(DISTINCT word)) FROM longest_matches), []::VARCHAR[]) AS words,
       (SELECT min(title) FROM longest_matches) AS title
FROM longest_length""",
    _EDITION_WORDS_SQL,
)

LONGEST_WORD_MATCHES_SQL = on_editions(
    """SELECT word, title, CAST(length(word) AS INTEGER) AS length
FROM longest_matches WHERE title IS NOT NULL""",
    _EDITION_WORDS_SQL,
)


def _on_first_format_dates(body: str) -> str:
    """DuckDB SQL: ``body`` over ``first_format`` (isbn, seq, title, publish_date, publish_precision)."""
    stripped = D.stripped_sql("publish_date_raw")
    return f"""WITH editions AS ({EDITION_ROWS_SQL}),
first_raw AS (
    SELECT CASE WHEN publish_date IS NOT NULL AND pattern NOT IN (3, 4) THEN pattern END AS pattern
    FROM ({D.parsed_dates_sql(f"""(
        SELECT {D.pattern_sql(stripped)} AS pattern, publish_date_raw, CAST(NULL AS VARCHAR) AS last_modified_raw
        FROM editions WHERE {stripped} <> '' ORDER BY seq LIMIT 1)""")})
),
first_format AS ({D.parsed_dates_sql(
        "(SELECT isbn, seq, title, publish_date_raw, CAST(NULL AS VARCHAR) AS last_modified_raw FROM editions)",
        only="(SELECT pattern FROM first_raw)",
    )})
{body}"""


PARSE_DATES_FIRST_FORMAT_SQL = _on_first_format_dates(
    "SELECT isbn, publish_date, publish_precision FROM first_format"
)

LATEST_EDITION_FIRST_FORMAT_SQL = _on_first_format_dates(
    _single_row(
        "SELECT title, publish_date FROM first_format WHERE publish_date IS NOT NULL ORDER BY publish_date DESC, seq LIMIT 1",
        "best.title, best.publish_date",
    )
)

TOP_PUBLISH_MONTH_FIRST_FORMAT_SQL = _on_first_format_dates(
    _single_row(
        """SELECT month(publish_date) AS month, count(*) AS n
FROM first_format WHERE publish_date IS NOT NULL GROUP BY 1 ORDER BY n DESC, month LIMIT 1""",
        _MONTH_NAME_SQL,
    )
)

AUTHOR_PROFILE_SQL = on_editions(
    """SELECT author, count(*) AS n_editions, count(DISTINCT title) AS n_titles,
       len(list_distinct(flatten(list(publishers)))) AS n_publishers,
       min(publish_date) AS first_date, max(publish_date) AS last_date
FROM (SELECT DISTINCT isbn, title, publish_date, publishers, author FROM (
    SELECT isbn, title, publish_date, publishers, unnest(authors) AS author FROM editions))
GROUP BY author"""
)

# The names at or above 0.75% of all entries, with exact counts, as approx_publisher_counts keeps them.
APPROX_PUBLISHER_COUNTS_SQL = _on_publisher_entries(
    """SELECT publisher, CAST(n AS DOUBLE) AS n_estimate FROM (
    SELECT publisher, count(*) AS n, sum(count(*)) OVER () AS total FROM publisher_entries GROUP BY publisher)
WHERE CAST(n AS DOUBLE) >= CAST(total AS DOUBLE) * CAST(0.0075 AS DOUBLE)"""
)

TOP_AUTHORS_BY_TITLES_SQL = _on_author_editions(
    """SELECT CAST(row_number() OVER (ORDER BY n_titles DESC, author) AS INTEGER) AS rank, author, n_titles
FROM (SELECT author, count(DISTINCT title) AS n_titles FROM author_editions GROUP BY author)
QUALIFY rank <= 10"""
)

PUBLISHER_YEARLY_COUNTS_SQL = _on_publisher_entries(
    """SELECT publisher, CAST(year(publish_date) AS INTEGER) AS year, count(DISTINCT isbn) AS n_editions
FROM publisher_entries WHERE publish_date IS NOT NULL GROUP BY 1, 2"""
)
