"""Saved responses of the book lookup service.

Two logs are kept: lookups by ISBN (``lookup_responses``) and detail requests
by record key (``detail_responses``).  Both may hold redelivered copies of a
response (same ``response_id``, identical rows), several attempts per key, and
late rows.  For each key the *decisive* response is the one with the greatest
``fetched_at``, then the greatest ``response_id``; it alone decides the key's
outcome, even when an older attempt succeeded.

One ISBN can hold a large share of all rows, so per-key results are plain
hash aggregates (``max_by``, ``count``, ``min``/``max``): Spark combines them
map-side before the shuffle and a hot key costs one row per task, never a
whole group in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.operators.ordering import quantiles, with_position
from shelfspark.plans.workspace import saved

RESPONSE_COLUMNS = ("response_id", "fetched_at", "http_status", "ok", "body")


def dedup_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; copies are identical, so any copy is kept."""
    return responses.dropDuplicates(["response_id"])


def _order_key() -> Column:
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def decisive_responses(responses: DataFrame, key: str) -> DataFrame:
    """The decisive response of every key: ``(key, response_id, fetched_at, ok, body)``."""
    return latest(responses.select(key, "response_id", "fetched_at", "ok", "body"), key)


def latest(rows: DataFrame, key: str) -> DataFrame:
    """The row of every key with the greatest ``fetched_at``, then ``response_id``."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), _order_key()).alias("r")).select(key, "r.*")


def attempts_per_key(responses: DataFrame, key: str) -> DataFrame:
    """Attempts, failures, fetch time range and decisive outcome per key.

    Copies are removed first (a shuffle on ``response_id``, which no key can
    skew); the per-key counts are then combined map-side.
    """
    unique = dedup_responses(responses.select(key, "response_id", "fetched_at", "ok"))
    return unique.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by(F.col("ok"), _order_key()).alias("decisive_ok"),
    )


def envelope_entry(body: Column, isbn: Column) -> Column:
    """The member ``"ISBN:<isbn>"`` of a lookup body, as a VARIANT; NULL when absent."""
    return _entry_of(J.parse_object(body), isbn)


def _entry_of(parsed: Column, isbn: Column) -> Column:
    return F.try_element_at(J.object_members(parsed), F.concat(F.lit("ISBN:"), isbn))


def _entry_columns(df: DataFrame) -> DataFrame:
    """Add ``_entry`` (the book object) and ``_entry_kind`` to rows with ``body`` and ``isbn``.

    The body is parsed once, in its own projection, and the entry's size is
    read from its top level only.
    """
    parsed = df.withColumn("_parsed", J.parse_object(F.col("body")))
    entry = parsed.withColumn("_entry", _entry_of(F.col("_parsed"), F.col("isbn"))).withColumn(
        "_entry_size", J.object_size(F.col("_entry"))
    )
    return entry.withColumn(
        "_entry_kind",
        F.when(F.col("_parsed").isNull(), F.lit("unparseable"))
        .when(F.col("_entry_size").isNull(), F.lit("no_entry"))
        .when(F.col("_entry_size") == 0, F.lit("empty_entry"))
        .otherwise(F.lit("usable")),
    )


def unwrap_lookups(spark: SparkSession, lookups: DataFrame, read: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(isbn, response_id, payload)``: each ISBN's decisive lookup, unwrapped.

    ``payload`` is the book object under ``"ISBN:<isbn>"`` as JSON text, or NULL
    when the decisive response failed, does not parse, lacks the member or
    holds an empty object.  With ``read``, it is what this function makes of the book object:
    every body is then read where it is scanned, and only the result is moved.
    """
    if read:
        return latest(unwrap_each(spark, lookups, read), "isbn").select("isbn", "response_id", "payload")
    decisive = decisive_responses(lookups.select("isbn", *RESPONSE_COLUMNS), "isbn")
    return unwrap_each(spark, decisive).select("isbn", "response_id", "payload")


def unwrap_each(spark: SparkSession, lookups: DataFrame, read: Callable[[Column], Column] = F.to_json) -> DataFrame:
    """``(isbn, response_id, fetched_at, payload)``: every given lookup response, unwrapped."""
    with J.last_member_wins(spark):
        classified = _entry_columns(lookups)
        out = classified.select(
            "isbn",
            "response_id",
            "fetched_at",
            F.when(F.col("ok") & (F.col("_entry_kind") == "usable"), read(F.col("_entry"))).alias("payload"),
        )
    return out


def failed_lookup_waits(lookups: DataFrame) -> DataFrame:
    """``(failure, n_failed, n_recovered, median_wait_s, p90_wait_s)`` per kind of failure.

    A failure's wait ends with the next response of its ISBN that succeeds.  That response is looked for within
    the failure's hour first, and then among the first successes of later hours, so the responses of a
    popular ISBN are never sorted together.
    """
    rows = dedup_responses(lookups.select("isbn", "response_id", "fetched_at", "http_status", "ok"))
    hour = F.floor(F.unix_micros("fetched_at") / 3_600_000_000)
    rows = rows.withColumns({"hour": hour, "at": F.unix_micros("fetched_at")})
    later = Window.partitionBy("isbn", "hour").orderBy(F.desc("at"), F.desc("response_id")).rowsBetween(Window.unboundedPreceding, -1)
    success = F.when(F.col("ok"), F.col("at"))
    within = rows.withColumn("same_hour", F.min(success).over(later)).where("NOT ok")
    hours = rows.groupBy("isbn", "hour").agg(F.min(success).alias("first"))
    later_hours = Window.partitionBy("isbn").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    after = hours.select("isbn", "hour", F.min("first").over(later_hours).alias("later_hour"))
    failed = within.join(after, ["isbn", "hour"]).select(
        F.coalesce(F.col("http_status").cast("string"), F.lit("timeout")).alias("failure"),
        ((F.coalesce("same_hour", "later_hour") - F.col("at")) / 1e6).alias("wait"),
    )
    counts = failed.groupBy("failure").agg(F.count(F.lit(1)).alias("n_failed"), F.count("wait").alias("n_recovered"))
    waits = quantiles(failed, "failure", "wait").select("failure", F.col("median").alias("median_wait_s"), F.col("p90").alias("p90_wait_s"))
    return counts.join(waits, "failure", "left")


def lookup_history(spark: SparkSession, lookups: DataFrame) -> DataFrame:
    """``(isbn, version, valid_from, valid_to, payload, n_responses)``: what the service said about each book, over time.

    A version is a run of successful, parseable responses with equal payloads; NULL says that the book was not found.
    Neighbours are found by their positions in one distributed order, so a popular ISBN's responses stay spread over tasks.
    """
    ok = dedup_responses(lookups.select("response_id", "isbn", "fetched_at", "ok", "body").where("ok"))
    with J.last_member_wins(spark):
        known = _entry_columns(ok).where("_entry_kind <> 'unparseable'")
        payload = F.when(F.col("_entry_kind") == "usable", F.to_json("_entry"))
        said = saved(known.select("isbn", "fetched_at", "response_id", payload.alias("payload")), "payloads")
    order = [F.col("isbn"), F.col("fetched_at"), F.col("response_id")]
    placed = with_position(said.select(*order, F.sha2(F.coalesce("payload", F.lit("")), 256).alias("value")), order, "place")
    before = placed.select("isbn", (F.col("place") + 1).alias("place"), F.col("value").alias("value_before"))
    changes = placed.join(before, ["isbn", "place"], "left").where("value_before IS NULL OR value_before <> value")
    versions = with_position(changes.select(*order, "place"), order, "number")
    after = versions.select(
        "isbn", (F.col("number") - 1).alias("number"), F.col("fetched_at").alias("valid_to"), F.col("place").alias("next_place")
    )
    ends = placed.groupBy("isbn").agg((F.max("place") + 1).alias("end"))
    firsts = versions.groupBy("isbn").agg(F.min("number").alias("first"))
    timed = versions.join(after, ["isbn", "number"], "left").join(ends, "isbn").join(firsts, "isbn")
    return timed.join(said.select("response_id", "payload"), "response_id").select(
        "isbn",
        (F.col("number") - F.col("first") + 1).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        "payload",
        (F.coalesce("next_place", "end") - F.col("place")).alias("n_responses"),
    )


def needed_responses(rows: DataFrame, key: str, usable: DataFrame) -> DataFrame:
    """The rows that later updates and recoveries can still need, copies once.

    These are the latest response of every ``key`` and the latest of those in ``usable`` (``key, response_id, fetched_at``).
    They are chosen by time and number; bodies are only read back for the chosen ones.
    """
    last = F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("response_id")
    kept = rows.groupBy(key).agg(last).union(usable.groupBy(key).agg(last))
    return dedup_responses(rows.join(kept.select("response_id").distinct(), "response_id", "left_semi"))


def usable_lookups(spark: SparkSession, lookups: DataFrame) -> DataFrame:
    """``(isbn, response_id, fetched_at)`` of the lookups that hold a book."""
    return unwrap_each(spark, lookups.where("ok")).where("payload IS NOT NULL").select("isbn", "response_id", "fetched_at")


def usable_details(spark: SparkSession, details: DataFrame) -> DataFrame:
    """``(record_key, response_id, fetched_at)`` of the detail responses that hold a record."""
    with J.last_member_wins(spark):
        found = details.where("ok").where(J.object_size(J.parse_object(F.col("body"))) > 0)
    return found.select("record_key", "response_id", "fetched_at")


def quarantine_bad_responses(spark: SparkSession, lookups: DataFrame) -> DataFrame:
    """``(response_id, isbn, reason)`` for successful responses that yield no payload."""
    ok = dedup_responses(lookups.select("response_id", "isbn", "ok", "body").filter(F.col("ok")))
    with J.last_member_wins(spark):
        classified = _entry_columns(ok)
        out = classified.filter(F.col("_entry_kind") != "usable").select(
            "response_id", "isbn", F.col("_entry_kind").alias("reason")
        )
    return out


def mentioned_record_keys(spark: SparkSession, lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct string ``key`` members of every book payload seen in lookups or the store."""
    with J.last_member_wins(spark):
        from_lookups = lookups.select(envelope_entry(F.col("body"), F.col("isbn")).alias("p"))
        from_store = store.select(J.parse_object(F.col("payload")).alias("p"))
        keys = from_lookups.unionByName(from_store).select(J.string_value(J.member(F.col("p"), "key")).alias("record_key"))
    return keys.filter(F.col("record_key").isNotNull()).distinct()


# DuckDB SQL over the lookup_responses table: one row per response_id.
DEDUP_LOOKUP_RESPONSES_SQL = """
SELECT DISTINCT response_id, isbn, fetched_at, http_status, ok, body
FROM lookup_responses
"""


def _attempts_sql(table: str, key: str) -> str:
    return f"""
WITH responses AS (SELECT DISTINCT response_id, {key}, fetched_at, ok FROM {table})
SELECT {key},
       count(DISTINCT response_id) AS n_responses,
       count(DISTINCT response_id) FILTER (WHERE NOT ok) AS n_failed,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       arg_max(ok, (fetched_at, response_id)) AS decisive_ok
FROM responses
GROUP BY {key}
"""


# DuckDB SQL over lookup_responses and detail_responses: attempts and the decisive outcome per key.
LOOKUP_ATTEMPTS_SQL = _attempts_sql("lookup_responses", "isbn")
DETAIL_ATTEMPTS_SQL = _attempts_sql("detail_responses", "record_key")


# DuckDB SQL over lookup_responses: bodies of distinct responses, parsed when they hold one
# JSON object, with the member named after the row's ISBN.
LOOKUP_ENTRIES_CTE = r"""
parsed AS (
    SELECT response_id, isbn, fetched_at, ok,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM (SELECT DISTINCT response_id, isbn, fetched_at, ok, body FROM lookup_responses)
),
entries AS (
    SELECT p.response_id, e.value AS entry
    FROM parsed p, json_each(p.doc) e
    WHERE e.key = 'ISBN:' || p.isbn
),
classified AS (
    SELECT p.*, x.entry,
           CASE WHEN p.doc IS NULL THEN 'unparseable'
                WHEN x.entry IS NULL OR json_type(x.entry) <> 'OBJECT' THEN 'no_entry'
                WHEN len(json_keys(x.entry)) = 0 THEN 'empty_entry'
                ELSE 'usable' END AS kind
    FROM parsed p LEFT JOIN entries x ON p.response_id = x.response_id
)
"""

# DuckDB SQL over lookup_responses (WITH clause items): each ISBN's decisive response and
# its unwrapped payload, as the table ``unwrapped``.
UNWRAPPED_CTE = f"""
{LOOKUP_ENTRIES_CTE},
unwrapped AS (
    SELECT isbn, response_id, CASE WHEN ok AND kind = 'usable' THEN entry END AS payload
    FROM classified
    QUALIFY row_number() OVER (
        PARTITION BY isbn ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1
)
"""

# DuckDB SQL over lookup_responses: each ISBN's decisive response and its unwrapped payload.
UNWRAPPED_LOOKUPS_SQL = f"""
WITH {UNWRAPPED_CTE}
SELECT isbn, response_id, payload FROM unwrapped
"""

# DuckDB SQL over lookup_responses: successful responses that yield no payload, with the reason.
QUARANTINED_RESPONSES_SQL = f"""
WITH {LOOKUP_ENTRIES_CTE}
SELECT response_id, isbn, kind AS reason
FROM classified
WHERE ok AND kind <> 'usable'
"""
