"""Parsing of free-text publish dates and modification timestamps.

Publish dates arrive as free text.  Seven whole-text patterns are tried in a
fixed order; the first that matches decides the date and its precision:

====  =====================  ====================  =========
 #    pattern                example               precision
====  =====================  ====================  =========
 0    full month d, yyyy     ``May 5, 2011``       day
 1    abbr. month d, yyyy    ``Sep 05, 2011``      day
 2    yyyy-MM-dd             ``2011-09-05``        day
 3    full month yyyy        ``May 2011``          month
 4    abbr. month yyyy       ``Sep 2011``          month
 5    yyyy-MM                ``2011-09``           month
 6    yyyy                   ``2011``              year
====  =====================  ====================  =========

Month names ignore case.  Missing parts become 1.  A text that matches a
pattern but names an impossible day (``Feb 30, 2001``) parses to NULL.

The text is stripped once and read with two capture patterns, one for the
named forms and one for the numeric forms; which of the seven patterns match
and the date they describe follow from the captured parts.  That keeps the
per-row work to a handful of regular-expression calls, all JVM-side, and
nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_space

# English month names, January first; the abbreviations are their first three letters.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(m[:3] for m in MONTH_NAMES)

# Precision of each of the seven patterns, in the order they are tried.
PATTERN_PRECISION = ("day", "day", "day", "month", "month", "month", "year")

_NAMED_MONTH_PATTERNS = (3, 4)

_NAMED = r"^([A-Za-z]+) (?:([0-9]{1,2}), )?([0-9]{4})\z"
_NUMERIC = r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?\z"
_LAST_MODIFIED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _month_number(name: Column) -> Column:
    """Month number of an English month name or abbreviation (any case)."""
    key = F.substring(F.lower(name), 1, 3)
    return F.array_position(F.array(*[F.lit(a) for a in MONTH_ABBREVIATIONS]), key).cast("int")


def _captures(text: Column) -> Column:
    def group(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    return F.struct(
        group(_NAMED, 1).alias("name"),
        group(_NAMED, 2).alias("nday"),
        group(_NAMED, 3).alias("nyear"),
        group(_NUMERIC, 1).alias("year"),
        group(_NUMERIC, 2).alias("month"),
        group(_NUMERIC, 3).alias("day"),
    )


def _candidates(c: str) -> Column:
    """``struct(matches array<boolean>[7], date)`` from the captured parts in column ``c``."""
    p = F.col(c)
    name = F.lower(p["name"])
    named = p["nyear"] != ""
    with_day = p["nday"] != ""
    full = name.isin(*MONTH_NAMES)
    abbr = name.isin(*MONTH_ABBREVIATIONS)
    numeric = p["year"] != ""
    matches = F.array(
        named & with_day & full,
        named & with_day & abbr,
        numeric & (p["day"] != ""),
        named & ~with_day & full,
        named & ~with_day & abbr,
        numeric & (p["month"] != "") & (p["day"] == ""),
        numeric & (p["month"] == ""),
    )
    year = F.when(named, p["nyear"]).otherwise(p["year"]).try_cast("int")
    month = F.when(named, _month_number(p["name"])).otherwise(F.coalesce(F.nullif(p["month"], F.lit("")).try_cast("int"), F.lit(1)))
    day = F.coalesce(F.nullif(F.when(named, p["nday"]).otherwise(p["day"]), F.lit("")).try_cast("int"), F.lit(1))
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    # Year 0 has no counterpart in most date libraries; it is treated as invalid.
    date = F.when((named | numeric) & (year >= 1), F.try_to_date(text, "yyyy-MM-dd"))
    return F.struct(matches.alias("matches"), date.alias("date"))


def with_date_candidates(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``: which of the seven patterns the stripped ``raw`` text matches, and its date.

    Each step is its own projection so that Spark evaluates the regular
    expressions once per row and later expressions read the result.
    """
    parts = f"{out}_parts"
    return (
        df.withColumn(parts, _captures(strip_space(F.col(raw))))
        .withColumn(out, _candidates(parts))
        .drop(parts)
    )


def first_pattern(candidates: str) -> Column:
    """Index of the first matching pattern, NULL when none matches."""
    pos = F.array_position(F.col(f"{candidates}.matches"), F.lit(True))
    return F.when(pos > 0, (pos - 1).cast("int"))


def shared_format(candidates: str) -> Column:
    """Index of the pattern that this date gives to a whole list of dates; NULL when it gives none.

    A month name with a year is no such format, and neither is text that names no possible date.
    """
    index = first_pattern(candidates)
    return F.when(F.col(f"{candidates}.date").isNotNull() & ~index.isin(*_NAMED_MONTH_PATTERNS), index)


def _precision(index: Column) -> Column:
    return F.get(F.array(*[F.lit(p) for p in PATTERN_PRECISION]), index)


def parsed_date(candidates: str) -> Column:
    """``struct(date, precision)`` using the first matching pattern."""
    date = F.when(first_pattern(candidates).isNotNull(), F.col(f"{candidates}.date"))
    return F.struct(date.alias("date"), F.when(date.isNotNull(), _precision(first_pattern(candidates))).alias("precision"))


def parsed_with_pattern(candidates: str, index: Column) -> Column:
    """``struct(date, precision)`` using only pattern ``index``; NULL when it does not match."""
    matched = F.coalesce(F.get(F.col(f"{candidates}.matches"), index), F.lit(False))
    date = F.when(matched, F.col(f"{candidates}.date"))
    return F.struct(date.alias("date"), F.when(date.isNotNull(), _precision(index)).alias("precision"))


def parse_last_modified(raw: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` as TIMESTAMP_NTZ; anything else NULL."""
    return F.when(F.regexp_like(raw, F.lit(_LAST_MODIFIED)), raw.try_cast("timestamp_ntz"))


def month_name(month: Column) -> Column:
    """Full English month name, capitalised, for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def _alternatives(words: tuple[str, ...]) -> str:
    return "(" + "|".join(words) + ")"


_EDGE_SPACE_SQL = r"^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$"
# The seven publish-date patterns in the order they are tried, as whole-text RE2 patterns
# matched without regard to case.
_PATTERNS_SQL = (
    _alternatives(MONTH_NAMES) + " [0-9]{1,2}, [0-9]{4}",
    _alternatives(MONTH_ABBREVIATIONS) + " [0-9]{1,2}, [0-9]{4}",
    "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    _alternatives(MONTH_NAMES) + " [0-9]{4}",
    _alternatives(MONTH_ABBREVIATIONS) + " [0-9]{4}",
    "[0-9]{4}-[0-9]{2}",
    "[0-9]{4}",
)
_MONTH_LIST_SQL = "[" + ", ".join(f"'{a}'" for a in MONTH_ABBREVIATIONS) + "]"


def stripped_sql(expr: str) -> str:
    """DuckDB SQL: the text of ``expr`` without surrounding white space."""
    return f"regexp_replace({expr}, '{_EDGE_SPACE_SQL}', '', 'g')"


def pattern_sql(text: str, only: str | None = None) -> str:
    """DuckDB SQL: index of the first of the seven patterns that matches ``text`` whole.

    With ``only`` (an SQL expression giving a pattern index) just that pattern
    is tried, unless it is NULL.  NULL when nothing matches.
    """
    if only is None:
        tried = [f"WHEN regexp_full_match({text}, '{p}', 'i') THEN {i}" for i, p in enumerate(_PATTERNS_SQL)]
    else:
        tried = [
            f"WHEN coalesce(({only}), {i}) = {i} AND regexp_full_match({text}, '{p}', 'i') THEN {i}" for i, p in enumerate(_PATTERNS_SQL)
        ]
    return "CASE " + " ".join(tried) + " END"


def parsed_dates_sql(source: str, only: str | None = None) -> str:
    """DuckDB SQL over ``source`` (with ``publish_date_raw`` and ``last_modified_raw``).

    Returns every column of ``source`` plus ``publish_date``,
    ``publish_precision`` and ``last_modified``.  With ``only`` (an SQL
    expression giving a pattern index) dates are read with that pattern alone, unless it is NULL.
    """
    return rf"""
WITH stripped AS (
    SELECT *, {stripped_sql("publish_date_raw")} AS _s FROM {source}
),
matched AS (
    SELECT *, {pattern_sql("_s", only)} AS _pattern FROM stripped
),
parts AS (
    SELECT *,
        CASE WHEN _pattern IN (0, 1, 3, 4) THEN CAST(right(_s, 4) AS INTEGER)
             WHEN _pattern IN (2, 5, 6) THEN CAST(left(_s, 4) AS INTEGER) END AS _year,
        CASE WHEN _pattern IN (0, 1, 3, 4) THEN list_position({_MONTH_LIST_SQL}, lower(left(_s, 3)))
             WHEN _pattern IN (2, 5) THEN CAST(substr(_s, 6, 2) AS INTEGER)
             ELSE 1 END AS _month,
        CASE WHEN _pattern IN (0, 1) THEN CAST(regexp_extract(_s, ' ([0-9]{{1,2}}),', 1) AS INTEGER)
             WHEN _pattern = 2 THEN CAST(substr(_s, 9, 2) AS INTEGER)
             ELSE 1 END AS _day
    FROM matched
),
dated AS (
    SELECT *,
        CASE WHEN _year >= 1 THEN TRY_CAST(printf('%04d-%02d-%02d', _year, _month, _day) AS DATE) END AS _date
    FROM parts
)
SELECT * EXCLUDE (_s, _pattern, _year, _month, _day, _date),
    _date AS publish_date,
    CASE WHEN _date IS NULL THEN NULL
         WHEN _pattern <= 2 THEN 'day'
         WHEN _pattern <= 5 THEN 'month'
         ELSE 'year' END AS publish_precision,
    CASE WHEN regexp_full_match(last_modified_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
         THEN TRY_CAST(last_modified_raw AS TIMESTAMP) END AS last_modified
FROM dated
"""
