"""Finding data for keys that a plain lookup leaves without any.

A key may be spelled differently from the one that was looked up, and a lookup that
failed last may have worked before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.functions.isbn import isbn13_of
from shelfspark.operators import enrich
from shelfspark.plans.workspace import saved
from shelfspark.sources import responses


def equivalent_isbns(isbns: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``isbns`` that are among ``wanted``, or another spelling of one (both ``isbn``, distinct)."""
    spelled = isbns.select("isbn", F.coalesce(isbn13_of(F.col("isbn")), "isbn").alias("_same"))
    return spelled.join(wanted.select(F.coalesce(isbn13_of(F.col("isbn")), "isbn").alias("_same")), "_same", "left_semi").select("isbn")


def resolve_equivalent_isbns(keys: DataFrame, known: DataFrame) -> DataFrame:
    """``(isbn, isbn13, source_isbn, payload)`` of every key in ``keys`` (``isbn``, distinct).

    ``known`` has ``(isbn, payload)``.  A key without a payload there takes the one of the
    smallest ISBN with the same ISBN-13.  Only ISBNs are compared; each payload is fetched once the source is chosen.
    """
    listed = keys.select("isbn", isbn13_of(F.col("isbn")).alias("isbn13"))
    sources = known.where("payload IS NOT NULL").select(F.col("isbn").alias("known_isbn"), isbn13_of(F.col("isbn")).alias("known_isbn13"))
    smallest = sources.where("known_isbn13 IS NOT NULL").groupBy("known_isbn13").agg(F.min("known_isbn").alias("other_isbn"))
    found = (
        listed.join(sources.select("known_isbn"), F.col("isbn") == F.col("known_isbn"), "left")
        .join(smallest, F.col("isbn13") == F.col("known_isbn13"), "left")
        .select("isbn", "isbn13", F.coalesce("known_isbn", "other_isbn").alias("source_isbn"))
    )
    payloads = known.select(F.col("isbn").alias("source_isbn"), "payload")
    return found.join(payloads, "source_isbn", "left").select("isbn", "isbn13", "source_isbn", "payload")


def recover_failed_lookups(spark: SparkSession, misses: DataFrame, lookups: DataFrame, details: DataFrame) -> DataFrame:
    """``(isbn, response_id, payload)`` of the ``misses`` for which some saved lookup holds a book.

    The latest such lookup counts, whatever came after it, and is completed from the latest
    detail response that holds a record.  Without one the payload stays as it is.  Only responses of
    misses are parsed.
    """
    tried = lookups.where("ok").join(misses.select("isbn"), "isbn", "left_semi")
    usable = responses.unwrap_each(spark, tried).where("payload IS NOT NULL")
    latest = responses.latest(usable, "isbn")
    with J.last_member_wins(spark):
        # A record key counts only when it is a string.
        key = J.string_value(J.member(J.parse_object(F.col("payload")), "key"))
        latest = saved(latest.select("isbn", "response_id", "payload", key.alias("record_key")), "usable-lookups")
        wanted = details.where("ok").join(latest.select("record_key"), "record_key", "left_semi")
        records = wanted.where(J.object_size(J.parse_object(F.col("body"))) > 0)
    completed = latest.join(records.select("record_key").distinct(), "record_key", "left_semi")
    merged = enrich.merge_details(spark, completed, records).select(F.col("isbn").alias("_isbn"), F.col("payload").alias("merged"))
    return latest.join(merged, F.col("isbn") == F.col("_isbn"), "left").select(
        "isbn", "response_id", F.coalesce("merged", "payload").alias("payload")
    )
