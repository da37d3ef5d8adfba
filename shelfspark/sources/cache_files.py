"""Exported cache files: one JSON object per file, mapping ISBN to payload.

A file is usable when its whole content is one JSON object.  Its members
become store entries: the member name is the ISBN and the member value (an
object, or ``null`` for a recorded miss) the payload.  A member name given
twice keeps its last value.  When several files hold an ISBN, the file with
the greatest ``file_id`` wins.

A keyed file cannot be split, so each file is parsed by one task; the work
spreads across files, and the per-ISBN choice is a map-side-combined
``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.functions.json import canonical_json_sql


# DuckDB SQL over cache_files: the files whose content is not one JSON object.
REJECTED_CACHE_FILES_SQL = r"""
SELECT file_id, file_name
FROM cache_files
WHERE NOT coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END, false)
"""

# DuckDB SQL over cache_files: every member of every usable file, a JSON null member as NULL;
# of two members with the same name in one file the last is kept.
_CACHE_FILE_ENTRIES_SQL = r"""
cache_entries AS (
    SELECT f.file_id, e.key AS isbn, CASE WHEN e.type <> 'NULL' THEN e.value END AS payload
    FROM (
        SELECT file_id, CASE WHEN json_valid(content) AND json_type(content) = 'OBJECT' THEN content::JSON END AS doc
        FROM cache_files
    ) f, json_each(f.doc) e
    QUALIFY row_number() OVER (PARTITION BY f.file_id, e.key ORDER BY e.id DESC) = 1
),
imported AS (
    SELECT isbn, payload, file_id
    FROM cache_entries
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY file_id DESC) = 1
)
"""

# DuckDB SQL over cache_files: one entry per ISBN, from the greatest file holding it.
IMPORTED_CACHE_SQL = f"""
WITH {_CACHE_FILE_ENTRIES_SQL}
SELECT isbn, payload, file_id FROM imported
"""

# DuckDB SQL over book_cache and cache_files: the store after importing the files.
STORE_AFTER_IMPORT_SQL = f"""
WITH {_CACHE_FILE_ENTRIES_SQL}
SELECT isbn, payload FROM book_cache
UNION ALL
SELECT isbn, payload FROM imported i
WHERE NOT EXISTS (SELECT 1 FROM book_cache b WHERE b.isbn = i.isbn)
"""

# Characters above which a file may not fit a VARIANT, or a string in it the parser's default limit.
_LARGE = 16_000_000


def _is_large() -> Column:
    return F.length("content") > _LARGE


def _parsed(files: DataFrame) -> DataFrame:
    return files.where(~_is_large()).withColumn("_members", J.object_members(J.parse_object(F.col("content"))))


def _parsed_large(files: DataFrame) -> DataFrame:
    """Large files with ``_members``, a map to the members' JSON text; NULL unless the content is one object.

    An object with the end mark follows the content, as in :func:`~shelfspark.functions.json.parse_object`.
    """
    whole = F.when(
        J.looks_like_object(F.col("content")), F.concat(F.lit("["), "content", F.lit(f',{{"{J.END_MARK}":null}}]'))
    )
    maps = F.from_json(whole, "array<map<string,string>>", {"maxStringLen": str(2**31 - 1)})
    ends = (F.size("_maps") == 2) & F.map_contains_key(F.get("_maps", 1), J.END_MARK)
    return files.where(_is_large()).withColumn("_maps", maps).withColumn("_members", F.when(ends, F.get("_maps", 0)))


def rejected_cache_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(file_id, file_name)`` of files whose content is not one JSON object."""
    with J.last_member_wins(spark):
        named = files.select("file_id", "file_name", F.coalesce("content", F.lit("")).alias("content"))
        rejected = [f(named).where("_members IS NULL").select("file_id", "file_name") for f in (_parsed, _parsed_large)]
        out = rejected[0].union(rejected[1])
    return out


def cache_file_entries(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(file_id, isbn, payload)``: every member of every usable file."""
    with J.last_member_wins(spark):
        members = _parsed(files.select("file_id", "content")).select(
            "file_id", F.explode("_members").alias("isbn", "value")
        )
        out = members.select("file_id", "isbn", J.json_text(F.col("value")).alias("payload"))
        # Here a member given twice is in the map twice.
        texts = _parsed_large(files.select("file_id", "content")).select(
            "file_id", F.posexplode("_members").alias("place", "isbn", "text")
        )
        last = texts.groupBy("file_id", "isbn").agg(F.max_by("text", "place").alias("text"))
        # A value too large for a VARIANT stays as it is; trying would only take memory.
        parsed = F.try_parse_json(F.when(F.length("text") <= _LARGE, F.col("text")))
        payload = F.coalesce(J.json_text(parsed), F.col("text"))
    return out.union(last.select("file_id", "isbn", payload.alias("payload")))


def import_cache_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(isbn, payload, file_id)``: one entry per ISBN, from the greatest file holding it."""
    entries = cache_file_entries(spark, files)
    best = entries.groupBy("isbn").agg(F.max_by(F.struct("payload", "file_id"), F.col("file_id")).alias("e"))
    return best.select("isbn", "e.payload", "e.file_id")


def cache_conflicts(spark: SparkSession, files: DataFrame, store: DataFrame) -> DataFrame:
    """ISBNs held by at least two cache sources, and how many distinct payloads they hold.

    Sources are the store and each usable file.  Payloads are compared as JSON
    values; a NULL payload is one value of its own.
    """
    with J.last_member_wins(spark):
        value = J.canonical_json(F.col("payload")).alias("value")
        from_files = cache_file_entries(spark, files).select("isbn", F.lit(False).alias("is_store"), value)
        from_store = store.select("isbn", F.lit(True).alias("is_store"), value)
    sources = from_files.unionByName(from_store)
    per_isbn = sources.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.bool_or("is_store").alias("in_store"),
        F.count_distinct("value").alias("n_payloads"),
    )
    return per_isbn.filter(F.col("n_sources") >= 2)


# DuckDB SQL over cache_files and book_cache: ISBNs held by several sources, with their
# number of distinct payloads compared as JSON values.
CACHE_CONFLICTS_SQL = f"""
WITH {_CACHE_FILE_ENTRIES_SQL},
sources AS (
    SELECT isbn, true AS is_store, payload FROM book_cache
    UNION ALL
    SELECT isbn, false AS is_store, payload FROM cache_entries
),
forms AS ({canonical_json_sql("sources", ("isbn", "is_store"), "payload")})
SELECT isbn, count(*) AS n_sources, bool_or(is_store) AS in_store, count(DISTINCT canon) AS n_payloads
FROM forms GROUP BY isbn HAVING count(*) >= 2
"""
