"""From stored book payloads to the typed edition table.

Flattening reads ten fixed fields from each payload, each with a default, and
tolerates every kind of malformed member: a wrong type gives the default
instead of an error.  The edition table then keeps one row per list key, in
list order, with dates parsed.

The steps are narrow projections and filters, so Spark runs them in one stage
per input; the only shuffles are the key deduplication and the joins that
attach payloads to keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.functions import dates as D
from shelfspark.functions import json as J
from shelfspark.operators.enrich import KEYS_CTE, UPDATED_STORE_SQL

FLAT_COLUMNS = (
    "isbn",
    "title",
    "authors",
    "publishers",
    "publish_date_raw",
    "number_of_pages",
    "goodreads_ids",
    "last_modified_raw",
    "description",
    "first_sentence",
)

EDITION_COLUMNS = (
    "isbn",
    "seq",
    "title",
    "authors",
    "publishers",
    "publish_date",
    "publish_precision",
    "number_of_pages",
    "goodreads_ids",
    "last_modified",
    "description",
    "first_sentence",
)

EDITION_SCHEMA = (
    "isbn string, seq bigint, title string, authors array<string>, publishers array<string>, publish_date date, "
    "publish_precision string, number_of_pages bigint, goodreads_ids array<string>, last_modified timestamp_ntz, "
    "description string, first_sentence string, publish_date_raw string"
)


def flat_payloads_sql(source: str, keep: tuple[str, ...] = ()) -> str:
    """DuckDB SQL over ``source`` (``isbn``, ``payload`` and ``keep``): the flat fields of every payload.

    Positive JSON integers are typed UBIGINT by DuckDB, so the page count
    accepts both integer types and keeps the values that fit a BIGINT.  DuckDB
    reads the first of two members with the same name where the flattening
    keeps the last; stored payloads carry no such objects.
    """
    kept = "".join(f"{k}, " for k in keep)
    return f"""
WITH parsed AS (
    SELECT isbn, {kept}
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload::JSON END AS v
    FROM {source}
),
arrays AS (
    SELECT isbn, {kept}v,
           CASE WHEN json_type(v, '$.authors') = 'ARRAY' THEN json_extract(v, '$.authors[*]') END AS author_items,
           CASE WHEN json_type(v, '$.publishers') = 'ARRAY' THEN json_extract(v, '$.publishers[*]') END AS publisher_items,
           CASE WHEN json_type(v, '$.identifiers') = 'OBJECT' AND json_type(v, '$.identifiers.goodreads') = 'ARRAY'
                THEN json_extract(v, '$.identifiers.goodreads[*]') END AS goodreads_items,
           CASE WHEN json_type(v, '$.excerpts') = 'ARRAY' THEN json_extract(v, '$.excerpts[*]') END AS excerpt_items
    FROM parsed
)
SELECT
    isbn, {kept}
    CASE WHEN json_type(v, '$.title') = 'VARCHAR' THEN json_extract_string(v, '$.title') END AS title,
    coalesce(list_filter(
        list_transform(author_items, lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END),
        lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]) AS authors,
    coalesce(list_filter(
        list_transform(publisher_items, lambda x: CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END),
        lambda s: s IS NOT NULL AND s <> ''), []::VARCHAR[]) AS publishers,
    CASE WHEN json_type(v, '$.publish_date') = 'VARCHAR' THEN json_extract_string(v, '$.publish_date') END AS publish_date_raw,
    CASE WHEN json_type(v, '$.number_of_pages') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.number_of_pages') AS BIGINT) END AS number_of_pages,
    coalesce(list_filter(
        list_transform(goodreads_items, lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
        lambda s: s IS NOT NULL), []::VARCHAR[]) AS goodreads_ids,
    CASE WHEN json_type(v, '$.last_modified') = 'OBJECT' AND json_type(v, '$.last_modified.value') = 'VARCHAR'
         THEN json_extract_string(v, '$.last_modified.value') END AS last_modified_raw,
    coalesce(CASE json_type(v, '$.description')
                 WHEN 'VARCHAR' THEN json_extract_string(v, '$.description')
                 WHEN 'OBJECT' THEN CASE WHEN json_type(v, '$.description.value') = 'VARCHAR'
                                         THEN json_extract_string(v, '$.description.value') END
             END, '') AS description,
    coalesce(list_filter(
        list_transform(excerpt_items, lambda x: CASE WHEN json_type(x, '$.first_sentence') = 'BOOLEAN'
                                                 AND json_extract_string(x, '$.first_sentence') = 'true'
                                                 AND json_type(x, '$.text') = 'VARCHAR'
                                                THEN json_extract_string(x, '$.text') END),
        lambda t: t IS NOT NULL AND t <> '')[1], '') AS first_sentence
FROM arrays
"""


# DuckDB condition on a flat record: it carries a value in at least one of its nine fields.
HAS_INFORMATION_SQL = """(
    coalesce(title <> '', false)
    OR len(authors) > 0 OR len(publishers) > 0 OR len(goodreads_ids) > 0
    OR coalesce(publish_date_raw <> '', false) OR coalesce(last_modified_raw <> '', false)
    OR coalesce(number_of_pages <> 0, false)
    OR description <> '' OR first_sentence <> ''
)"""

# DuckDB SQL over book_cache: the flat fields of every stored payload, with their defaults.
FLAT_PAYLOADS_SQL = flat_payloads_sql("book_cache")

# DuckDB SQL over book_cache: the flat records that carry a value in at least one field.
NON_EMPTY_PAYLOADS_SQL = f"SELECT * FROM ({FLAT_PAYLOADS_SQL}) flat WHERE {HAS_INFORMATION_SQL}"

# DuckDB SQL over book_cache: parsed publish dates and modification times of stored payloads.
PUBLISH_DATES_SQL = f"""
SELECT isbn, publish_date, publish_precision, last_modified
FROM ({D.parsed_dates_sql(f"({FLAT_PAYLOADS_SQL})")})
"""


def _empty_strings():
    return F.array().cast("array<string>")


def _names(v: Column, field: str) -> Column:
    """Non-empty string ``name`` of each object element of an array member, in order."""
    elements = J.array_elements(J.member(v, field))
    names = F.transform(elements, lambda x: J.string_value(J.member(x, "name")))
    return F.coalesce(F.filter(names, lambda s: s.isNotNull() & (s != "")), _empty_strings())


def _goodreads(v: Column) -> Column:
    identifiers = J.member(v, "identifiers")
    ids = J.array_elements(J.member(F.when(J.is_object(identifiers), identifiers), "goodreads"))
    strings = F.transform(ids, lambda x: J.string_value(x))
    return F.coalesce(F.filter(strings, lambda s: s.isNotNull()), _empty_strings())


def _last_modified_raw(v: Column) -> Column:
    lm = J.member(v, "last_modified")
    return F.when(J.is_object(lm), J.string_value(J.member(lm, "value")))


def _description(v: Column) -> Column:
    d = J.member(v, "description")
    text = F.when(J.is_string(d), J.string_value(d)).when(J.is_object(d), J.string_value(J.member(d, "value")))
    return F.coalesce(text, F.lit(""))


def _first_sentence(v: Column) -> Column:
    excerpts = J.array_elements(J.member(v, "excerpts"))
    texts = F.transform(
        excerpts,
        lambda x: F.when(J.is_true(J.member(x, "first_sentence")), J.string_value(J.member(x, "text"))),
    )
    return F.coalesce(F.get(F.filter(texts, lambda t: t.isNotNull() & (t != "")), 0), F.lit(""))


def fields_of(v: Column) -> list[Column]:
    """The nine non-key catalog fields of a parsed payload, with their defaults."""
    return [
        J.string_value(J.member(v, "title")).alias("title"),
        _names(v, "authors").alias("authors"),
        _names(v, "publishers").alias("publishers"),
        J.string_value(J.member(v, "publish_date")).alias("publish_date_raw"),
        J.integer_value(J.member(v, "number_of_pages")).alias("number_of_pages"),
        _goodreads(v).alias("goodreads_ids"),
        _last_modified_raw(v).alias("last_modified_raw"),
        _description(v).alias("description"),
        _first_sentence(v).alias("first_sentence"),
    ]


def detail_fields(v: Column) -> dict[str, Column]:
    """The catalog fields that a parsed detail record gives its book."""
    return {"last_modified_raw": _last_modified_raw(v), "description": _description(v)}


def looked_up_fields(v: Column) -> Column:
    """The catalog fields of a looked-up book object and its ``key``, as one struct.

    A book with a key takes its description from its detail, so its own is left out.
    """
    key = J.member(v, "key")
    return F.struct(key.alias("key"), *fields_of(v)).withField("description", F.when(key.isNull(), _description(v)))


def flatten_payloads(
    spark: SparkSession, payloads: DataFrame, keep: tuple[str, ...] = (), drop_empty: bool = False
) -> DataFrame:
    """``isbn`` plus the nine flat fields for every ``(isbn, payload)`` row.

    Each payload is parsed once.  With ``drop_empty`` the records without
    information are removed inside the same expression: the record is built
    as a struct and filtered by a lambda before ``inline`` expands it, which
    keeps Spark from pushing the test below the projection and re-parsing the
    payload for every field it looks at.  Payloads may also be structs that hold the fields.
    """
    with J.last_member_wins(spark):
        if isinstance(payloads.schema["payload"].dataType, StructType):
            parsed = payloads.select("isbn", *keep, F.col("payload").alias("_v"))
            fields = [F.col(f"_v.{c}").alias(c) for c in FLAT_COLUMNS[1:]]
        else:
            parsed = payloads.select("isbn", *keep, J.parse_object(F.col("payload")).alias("_v"))
            fields = fields_of(F.col("_v"))
        record = F.struct(F.col("isbn"), *[F.col(k) for k in keep], *fields)
        records = F.array(record)
        if drop_empty:
            records = F.filter(records, lambda r: has_information(lambda c: r[c]))
        out = parsed.select(F.inline(records))
    return out


def has_information(field=F.col) -> Column:
    """True when a flat record carries a value in at least one of its nine fields.

    ``field`` maps a field name to its column (a DataFrame column by default,
    or a member of a struct).  Dates are tested on their raw text, so a record
    whose only value is an unparseable date is kept, while one whose only
    value is 0 pages is not.
    """

    def text_set(c: str) -> Column:
        return F.coalesce(field(c) != "", F.lit(False))

    return (
        text_set("title")
        | (F.size(field("authors")) > 0)
        | (F.size(field("publishers")) > 0)
        | (F.size(field("goodreads_ids")) > 0)
        | text_set("publish_date_raw")
        | text_set("last_modified_raw")
        | F.coalesce(field("number_of_pages") != 0, F.lit(False))
        | text_set("description")
        | text_set("first_sentence")
    )


def drop_empty_records(flat: DataFrame) -> DataFrame:
    """Keep the flat records that carry any information (rows are unchanged)."""
    return flat.filter(has_information())


def with_parsed_dates(flat: DataFrame) -> DataFrame:
    """Add ``publish_date``, ``publish_precision`` and ``last_modified`` to flat records."""
    with_candidates = D.with_date_candidates(flat, "publish_date_raw", "_pd")
    parsed = with_candidates.withColumn("_parsed", D.parsed_date("_pd"))
    return parsed.select(
        *flat.columns,
        F.col("_parsed.date").alias("publish_date"),
        F.col("_parsed.precision").alias("publish_precision"),
        D.parse_last_modified(F.col("last_modified_raw")).alias("last_modified"),
    )


def first_line_per_key(resolved_lines: DataFrame) -> DataFrame:
    """One row per ``isbn``, taken from its line with the smallest ``seq``.

    Lines of one key carry the same payload, so the other columns follow the
    key; ``min_by`` is combined map-side, so a key repeated on many lines never
    gathers in one task.
    """
    others = [c for c in resolved_lines.columns if c not in ("isbn", "seq")]
    agg = resolved_lines.groupBy("isbn").agg(
        F.min_by(F.struct(F.col("seq"), *[F.col(c) for c in others]), F.col("seq")).alias("r")
    )
    return agg.select("isbn", "r.seq", *[F.col(f"r.{c}").alias(c) for c in others])


def editions_from_payloads(spark: SparkSession, keyed_payloads: DataFrame) -> DataFrame:
    """The edition table from ``(isbn, seq, payload)`` rows, one per key.

    Records without information are dropped before dates are parsed; the
    result keeps ``publish_date_raw`` for jobs that re-parse dates.
    """
    kept = flatten_payloads(spark, keyed_payloads, keep=("seq",), drop_empty=True)
    return with_parsed_dates(kept).select(*EDITION_COLUMNS, "publish_date_raw")


# DuckDB SQL over the four catalog inputs: the edition table.  The store after an update
# gives each distinct list key its payload; the payloads are flattened, empty records
# dropped and dates parsed.  The raw publish date is kept for the jobs that re-parse it.
EDITION_ROWS_SQL = f"""
WITH {KEYS_CTE},
store AS ({UPDATED_STORE_SQL}),
first_lines AS (SELECT isbn, min(seq) AS seq FROM keys GROUP BY isbn),
edition_payloads AS (SELECT f.isbn, f.seq, s.payload FROM first_lines f JOIN store s ON f.isbn = s.isbn),
flat AS ({flat_payloads_sql("edition_payloads", keep=("seq",))}),
non_empty AS (SELECT * FROM flat WHERE {HAS_INFORMATION_SQL}),
edition_rows AS ({D.parsed_dates_sql("non_empty")})
SELECT {", ".join(EDITION_COLUMNS)}, publish_date_raw FROM edition_rows
"""

# DuckDB SQL over the four catalog inputs: the edition table's columns.
EDITIONS_SQL = f"SELECT {', '.join(EDITION_COLUMNS)} FROM ({EDITION_ROWS_SQL})"
