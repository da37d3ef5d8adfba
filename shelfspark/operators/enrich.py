"""Resolving list keys through the cache store and the saved responses.

The store maps ISBN to a merged payload; a NULL payload records a known miss
and counts as a hit.  A key the store lacks is resolved from its decisive
lookup and, when the lookup payload names a record ``key``, from that
record's decisive detail response:

* decisive lookup failed, unparseable, empty or mismatched: a miss (NULL);
* payload without ``key``: kept as it is;
* payload with ``key`` K and a usable decisive detail for K: its
  ``last_modified`` and ``description`` members are replaced by the detail's
  (an empty object where the detail lacks one);
* decisive detail failed or not a JSON object: a miss (NULL);
* no lookup yet, or no detail yet for K: *pending*, nothing is stored.

All joins are equi-joins on the key.  List lines can repeat one key many
times; per-key work is done on distinct keys, and adaptive execution splits a
skewed join partition when line-level rows need a per-key value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.functions.json import canonical_json_sql
from shelfspark.sources.responses import LOOKUP_ENTRIES_CTE, RESPONSE_COLUMNS, UNWRAPPED_CTE, decisive_responses


def distinct_keys(keys: DataFrame) -> DataFrame:
    """``(isbn, first_seq, n_lines)`` for every distinct list key."""
    return keys.groupBy("isbn").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n_lines"))


def resolve_from_store(keys: DataFrame, store: DataFrame) -> DataFrame:
    """``(seq, isbn, in_store, payload)``: every list line with its stored payload."""
    stored = store.select("isbn", "payload", F.lit(True).alias("in_store"))
    joined = keys.select("seq", "isbn").join(stored, "isbn", "left")
    return joined.select("seq", "isbn", F.coalesce("in_store", F.lit(False)).alias("in_store"), "payload")


def find_uncached_keys(keys: DataFrame, store: DataFrame) -> DataFrame:
    """``(isbn, first_seq)`` for distinct list keys the store has never recorded."""
    return distinct_keys(keys).join(store.select("isbn"), "isbn", "left_anti").select("isbn", "first_seq")


def record_key_of(payload_col: str = "payload"):
    """Columns telling whether a payload has a ``key`` member and its text."""
    v = J.parse_object(F.col(payload_col))
    key = J.member(v, "key")
    return key.isNotNull().alias("has_key"), F.try_variant_get(key, "$", "string").alias("record_key")


def merge_details(
    spark: SparkSession,
    unwrapped: DataFrame,
    details: DataFrame,
    keep: tuple[str, ...] = (),
    detail_fields: Callable[[Column], dict[str, Column]] | None = None,
) -> DataFrame:
    """``(isbn, payload)`` and ``keep`` for every non-pending looked-up ISBN, completed from its detail.

    Each text is parsed once.  Lookups without a record key get a join key of their
    own that no detail has, so that misses spread over all tasks.  Details are grouped by
    the join key itself, so their bodies are shuffled once for both.

    With ``detail_fields``, payloads are structs of fields instead of texts, among them ``key``, and
    are completed with the fields that this function reads from the detail.
    """
    decisive = decisive_responses(details.select(F.concat(F.lit("="), "record_key").alias("_join"), *RESPONSE_COLUMNS), "_join")
    with J.last_member_wins(spark):
        usable = decisive.select(
            "_join",
            F.col("ok").alias("detail_ok"),
            J.parse_object(F.col("body")).alias("detail"),
        )
        read = F.col("payload") if detail_fields else J.parse_object(F.col("payload"))
        parsed = unwrapped.select("isbn", *keep, "payload", read.alias("_object"))
        key = F.col("_object.key") if detail_fields else J.member(F.col("_object"), "key")
        named = F.concat(F.lit("="), F.try_variant_get(key, "$", "string"))
        lookups = parsed.withColumn("has_key", key.isNotNull()).select(
            "isbn",
            *keep,
            "has_key",
            F.when(~F.col("has_key"), F.col("payload")).alias("complete"),
            F.when(F.col("has_key"), F.col("_object")).alias("incomplete"),
            F.coalesce(named, F.concat(F.lit("-"), "isbn")).alias("_join"),
        )
        if detail_fields:
            replaced = F.col("incomplete")
            for name, value in detail_fields(F.col("detail")).items():
                replaced = replaced.withField(name, value)
        else:
            replaced = F.to_json(_with_detail_members(F.col("incomplete"), F.col("detail")))
        completed = F.when(F.col("has_key") & F.col("detail_ok") & F.col("detail").isNotNull(), replaced)
        pending = F.col("has_key") & F.col("detail_ok").isNull()
        out = lookups.join(usable, "_join", "left").filter(~pending)
        out = out.select("isbn", *keep, F.coalesce("complete", completed).alias("payload"))
    return out


def _with_detail_members(book: Column, detail: Column) -> Column:
    """The members of a book object with the detail's ``last_modified`` and ``description``."""
    empty = F.parse_json(F.lit("{}"))
    return F.map_concat(
        F.map_filter(J.object_members(book), lambda k, _v: ~k.isin("last_modified", "description")),
        F.create_map(
            F.lit("last_modified"),
            F.coalesce(J.member(detail, "last_modified"), empty),
            F.lit("description"),
            F.coalesce(J.member(detail, "description"), empty),
        ),
    )


def new_store_entries(keys: DataFrame, store: DataFrame, merged: DataFrame) -> DataFrame:
    """``(isbn, payload)`` to add to the store: uncached list keys that are no longer pending."""
    missing = find_uncached_keys(keys, store).select("isbn")
    return missing.join(merged, "isbn", "inner").select("isbn", "payload")


def store_after_update(store: DataFrame, additions: DataFrame) -> DataFrame:
    """The store with ``additions`` appended; existing entries are never changed."""
    fresh = additions.join(store.select("isbn"), "isbn", "left_anti")
    return store.select("isbn", "payload").unionByName(fresh.select("isbn", "payload"))


def resolution_status(keys: DataFrame, store: DataFrame, merged: DataFrame) -> DataFrame:
    """``(isbn, status, n_lines)`` with status cached, resolved, miss or pending."""
    per_key = distinct_keys(keys)
    stored = store.select("isbn", F.lit(True).alias("_cached"))
    fresh = merged.select("isbn", F.lit(True).alias("_merged"), F.col("payload").isNotNull().alias("_found"))
    joined = per_key.join(stored, "isbn", "left").join(fresh, "isbn", "left")
    status = (
        F.when(F.col("_cached"), F.lit("cached"))
        .when(F.col("_merged") & F.col("_found"), F.lit("resolved"))
        .when(F.col("_merged"), F.lit("miss"))
        .otherwise(F.lit("pending"))
    )
    return joined.select("isbn", status.alias("status"), "n_lines")


def fetch_worklist(
    spark: SparkSession, keys: DataFrame, store: DataFrame, lookups: DataFrame, unwrapped: DataFrame, details: DataFrame
) -> DataFrame:
    """``(isbn, need, record_key)`` for uncached keys still waiting for a response."""
    uncached = find_uncached_keys(keys, store).select("isbn")
    looked_up = lookups.select("isbn").distinct().withColumn("_looked_up", F.lit(True))
    detail_keys = details.select("record_key").distinct().withColumn("_has_detail", F.lit(True))
    with J.last_member_wins(spark):
        with_key = unwrapped.select("isbn", *record_key_of())
    joined = (
        uncached.join(looked_up, "isbn", "left")
        .join(with_key, "isbn", "left")
        .join(detail_keys, "record_key", "left")
    )
    need = (
        F.when(F.col("_looked_up").isNull(), F.lit("lookup"))
        .when(F.col("has_key") & F.col("_has_detail").isNull(), F.lit("detail"))
    )
    out = joined.select(
        "isbn",
        need.alias("need"),
        F.when(need == "detail", F.col("record_key")).alias("record_key"),
    )
    return out.filter(F.col("need").isNotNull())


def stale_cache_entries(store: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored entries whose payload differs, as a JSON value, from a fresh resolution."""
    joined = store.select("isbn", F.col("payload").alias("stored")).join(
        merged.select("isbn", F.col("payload").alias("fresh")), "isbn", "inner"
    )
    with J.last_member_wins(store.sparkSession):
        differing = joined.filter(J.canonical_json(F.col("stored")) != J.canonical_json(F.col("fresh")))
    return differing.select(
        "isbn", F.col("stored").isNull().alias("stored_null"), F.col("fresh").isNull().alias("fresh_null")
    )


def orphan_detail_responses(details: DataFrame, mentioned_keys: DataFrame) -> DataFrame:
    """``(record_key, n_responses)`` for detail keys no payload mentions."""
    counts = details.select("record_key", "response_id").distinct().groupBy("record_key").agg(
        F.count(F.lit(1)).alias("n_responses")
    )
    return counts.join(mentioned_keys, "record_key", "left_anti")


# DuckDB SQL over isbn_lines (a WITH clause item): the non-blank list lines as ``keys``.
KEYS_CTE = r"""
keys AS (
    SELECT seq, isbn
    FROM (
        SELECT line_id AS seq,
               regexp_replace(line, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS isbn
        FROM isbn_lines
    )
    WHERE isbn <> ''
)
"""

# DuckDB SQL over isbn_lines and book_cache: distinct keys the store has never recorded.
UNCACHED_KEYS_SQL = f"""
WITH {KEYS_CTE}
SELECT isbn, min(seq) AS first_seq
FROM keys
WHERE NOT EXISTS (SELECT 1 FROM book_cache b WHERE b.isbn = keys.isbn)
GROUP BY isbn
"""

# DuckDB SQL over isbn_lines and book_cache: every list line with the payload the store holds for it.
LINES_WITH_STORED_PAYLOADS_SQL = f"""
WITH {KEYS_CTE}
SELECT k.seq, k.isbn, b.isbn IS NOT NULL AS in_store, b.payload
FROM keys k LEFT JOIN book_cache b ON k.isbn = b.isbn
"""

# DuckDB SQL over isbn_lines and book_cache: one resolved record per key, from its first line.
FIRST_LINE_PER_KEY_SQL = f"""
WITH {KEYS_CTE},
first_lines AS (SELECT isbn, min(seq) AS seq FROM keys GROUP BY isbn)
SELECT f.isbn, f.seq, b.isbn IS NOT NULL AS in_store, b.payload
FROM first_lines f LEFT JOIN book_cache b ON f.isbn = b.isbn
"""

# DuckDB SQL over lookup_responses and detail_responses (WITH clause items): every
# non-pending looked-up ISBN with its payload completed from the decisive detail, as the
# table ``merged``.  The completed object is rebuilt member by member.
MERGED_CTE = f"""
{UNWRAPPED_CTE},
details AS (
    SELECT record_key, ok AS detail_ok,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS detail
    FROM (SELECT DISTINCT response_id, record_key, fetched_at, ok, body FROM detail_responses)
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1
),
with_details AS (
    SELECT u.isbn, u.payload,
           json_type(u.payload, '$.key') IS NOT NULL AS has_key,
           d.detail_ok, d.detail
    FROM unwrapped u
    LEFT JOIN details d ON json_extract_string(u.payload, '$.key') = d.record_key
),
completed_members AS (
    SELECT w.isbn, e.key AS name, e.value
    FROM with_details w, json_each(w.payload) e
    WHERE w.has_key AND w.detail_ok AND w.detail IS NOT NULL AND e.key NOT IN ('last_modified', 'description')
    UNION ALL
    SELECT isbn, n.name, coalesce(json_extract(detail, '$.' || n.name), '{{}}'::JSON)
    FROM with_details, (VALUES ('last_modified'), ('description')) n(name)
    WHERE has_key AND detail_ok AND detail IS NOT NULL
),
completed AS (
    SELECT isbn, json_group_object(name, value) AS payload FROM completed_members GROUP BY isbn
),
merged AS (
    SELECT w.isbn,
           CASE WHEN w.payload IS NULL THEN NULL
                WHEN NOT w.has_key THEN w.payload
                WHEN w.detail_ok AND w.detail IS NOT NULL THEN c.payload
           END AS payload
    FROM with_details w LEFT JOIN completed c ON w.isbn = c.isbn
    WHERE NOT (w.payload IS NOT NULL AND w.has_key AND w.detail_ok IS NULL)
)
"""

# DuckDB SQL over lookup_responses and detail_responses: looked-up payloads completed from details.
MERGED_DETAILS_SQL = f"""
WITH {MERGED_CTE}
SELECT isbn, payload FROM merged
"""

# DuckDB SQL over the four catalog inputs: the store after one update, the base rows
# unchanged and the non-pending uncached list keys added.
UPDATED_STORE_SQL = f"""
WITH {KEYS_CTE}, {MERGED_CTE}
SELECT isbn, payload FROM book_cache
UNION ALL
SELECT m.isbn, m.payload FROM merged m
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.isbn = m.isbn)
  AND NOT EXISTS (SELECT 1 FROM book_cache b WHERE b.isbn = m.isbn)
"""

# DuckDB SQL over the four catalog inputs: cached, resolved, miss or pending per distinct list key.
RESOLUTION_STATUS_SQL = f"""
WITH {KEYS_CTE}, {MERGED_CTE},
per_key AS (SELECT isbn, count(*) AS n_lines FROM keys GROUP BY isbn)
SELECT p.isbn,
       CASE WHEN EXISTS (SELECT 1 FROM book_cache b WHERE b.isbn = p.isbn) THEN 'cached'
            WHEN m.isbn IS NOT NULL AND m.payload IS NOT NULL THEN 'resolved'
            WHEN m.isbn IS NOT NULL THEN 'miss'
            ELSE 'pending' END AS status,
       p.n_lines
FROM per_key p LEFT JOIN merged m ON p.isbn = m.isbn
"""

# DuckDB SQL over the four catalog inputs: pending uncached keys and the response they wait for.
FETCH_WORKLIST_SQL = f"""
WITH {KEYS_CTE}, {MERGED_CTE},
pending AS (
    SELECT DISTINCT isbn FROM keys
    WHERE NOT EXISTS (SELECT 1 FROM book_cache b WHERE b.isbn = keys.isbn)
      AND NOT EXISTS (SELECT 1 FROM merged m WHERE m.isbn = keys.isbn)
),
needs AS (
    SELECT p.isbn,
           CASE WHEN NOT EXISTS (SELECT 1 FROM lookup_responses l WHERE l.isbn = p.isbn) THEN 'lookup'
                WHEN json_type(u.payload, '$.key') IS NOT NULL
                     AND NOT EXISTS (SELECT 1 FROM detail_responses d
                                     WHERE d.record_key = json_extract_string(u.payload, '$.key')) THEN 'detail'
           END AS need,
           json_extract_string(u.payload, '$.key') AS key_text
    FROM pending p LEFT JOIN unwrapped u ON p.isbn = u.isbn
)
SELECT isbn, need, CASE WHEN need = 'detail' THEN key_text END AS record_key
FROM needs
WHERE need IS NOT NULL
"""

# DuckDB SQL over detail_responses, lookup_responses and book_cache: detail keys no payload mentions.
ORPHAN_DETAILS_SQL = f"""
WITH {LOOKUP_ENTRIES_CTE},
mentioned AS (
    SELECT json_extract_string(entry, '$.key') AS record_key
    FROM classified WHERE json_type(entry, '$.key') = 'VARCHAR'
    UNION
    SELECT json_extract_string(payload, '$.key')
    FROM book_cache
    WHERE CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_type(payload, '$.key') = 'VARCHAR' END
)
SELECT record_key, count(DISTINCT response_id) AS n_responses
FROM detail_responses d
WHERE NOT EXISTS (SELECT 1 FROM mentioned m WHERE m.record_key = d.record_key)
GROUP BY record_key
"""

# DuckDB SQL over the four catalog inputs: stored entries whose payload differs, as a JSON
# value, from what the saved responses resolve now.
STALE_ENTRIES_SQL = f"""
WITH {MERGED_CTE},
pairs AS (SELECT b.isbn, b.payload AS stored, m.payload AS fresh FROM book_cache b JOIN merged m ON b.isbn = m.isbn),
stored_forms AS ({canonical_json_sql("pairs", ("isbn",), "stored")}),
fresh_forms AS ({canonical_json_sql("pairs", ("isbn",), "fresh")})
SELECT p.isbn, p.stored IS NULL AS stored_null, p.fresh IS NULL AS fresh_null
FROM pairs p JOIN stored_forms s ON p.isbn = s.isbn JOIN fresh_forms f ON p.isbn = f.isbn
WHERE s.canon <> f.canon
"""
