"""Importing a cache that is one keyed JSON file of any size.

Such a file can't be parsed by one task, and cut anywhere it is no JSON.  But whether a comma separates two
members depends on two sums only: the number of quotes before it says whether it stands in a text, and the number
of brackets opened and closed outside of texts how deep it lies.  So tasks read the file in
fragments that end at commas, sum quotes and then brackets over their own part, and the sums of
the parts before complete theirs.  The fragments between two commas of the outer object are one member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.operators.ordering import with_running_total
from shelfspark.plans.workspace import saved


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """``part, place, text``: the file's text between commas, with its place in file order."""
    scan = spark.read.option("lineSep", ",").text(path)
    return saved(
        scan.select(
            F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), F.col("value").alias("text")
        ),
        "fragments",
    )


def _with_sum_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows before: those of earlier parts and of their own."""
    parts = rows.groupBy("part").agg(F.sum(value).alias("_sum"))
    offsets = with_running_total(parts, [F.col("part")], "_sum", "_before").select("part", "_before")
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(offsets, "part").withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(earlier), F.lit(0))).drop("_before")


def _members(spark: SparkSession, path: str) -> DataFrame:
    """``member, text`` of every member of the outer object, in order; the outer brackets stay on the first and the last."""
    # Without escaped characters, every quote begins or ends a text.
    pieces = F.split(F.regexp_replace("text", r"(?s)\\.", ""), '"')
    rows = _fragments(spark, path).withColumn("_pieces", pieces)
    rows = _with_sum_before(rows, F.size("_pieces") - 1, "_quotes")
    outside = F.array_join(F.filter("_pieces", lambda _, i: (i + F.col("_quotes")) % 2 == 0), "")
    rows = rows.select(
        "part", "place", "text",
        ((F.col("_quotes") + F.size("_pieces")) % 2 == 1).alias("_complete"),
        (F.regexp_count(outside, F.lit(r"[\[{]")) - F.regexp_count(outside, F.lit(r"[\]}]"))).alias("_opened"),
    )
    rows = _with_sum_before(saved(rows, "brackets"), F.col("_opened"), "_depth")
    ends = F.col("_complete") & (F.col("_depth") + F.col("_opened") == 1)
    rows = _with_sum_before(saved(rows.withColumn("_ends", ends.cast("int")), "depths"), F.col("_ends"), "member")
    found = F.array_sort(F.collect_list(F.struct("part", "place", "text")))
    return rows.groupBy("member").agg(F.array_join(F.transform(found, lambda x: x["text"]), ",").alias("text"))


def import_large_cache_file(spark: SparkSession, path: str) -> DataFrame | None:
    """``(isbn, payload)`` of the members of one JSON object in the UTF-8 file ``path``; NULL if it holds anything else.

    A member name that occurs several times keeps its last value, and JSON ``null`` gives NULL.
    No task holds more than a part of the file or one member.
    """
    members = saved(_members(spark, path), "members")
    last = members.agg(F.max("member")).first()[0] or 0
    text = F.btrim("text", F.lit(" \t\r\n"))
    text = F.when(F.col("member") == 0, F.regexp_replace(text, r"\A\{", "")).otherwise(text)
    bare = F.when((F.col("member") == last) & F.endswith(text, F.lit("}")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    with J.last_member_wins(spark):
        parsed = members.select(
            "member",
            J.object_members(J.parse_object(F.concat(F.lit("{"), bare, F.lit("}")))).alias("_entry"),
            (((F.col("member") > 0) | F.col("text").rlike(r"\A[ \t\r\n]*\{")) & ((F.col("member") < last) | F.col("text").rlike(r"\}[ \t\r\n]*\z"))).alias("_framed"),
        )
        size = F.size("_entry")
        valid = F.col("_framed") & ((size == 1) | ((size == 0) & F.lit(last == 0)))
        entries = parsed.select("member", F.coalesce(valid, F.lit(False)).alias("_valid"), F.explode_outer("_entry").alias("isbn", "_value"))
        entries = saved(entries.select("member", "_valid", "isbn", J.json_text(F.col("_value")).alias("payload")), "large-file-entries")
    # A comma at the very end starts no fragment; only the file's length tells of it.
    length = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    ends_in_comma = members.agg(F.sum(F.octet_length("text") + 1)).first()[0] == length
    if ends_in_comma or not entries.agg(F.coalesce(F.bool_and("_valid"), F.lit(False))).first()[0]:
        return None
    best = entries.where("isbn IS NOT NULL").groupBy("isbn").agg(F.max_by(F.struct("payload"), "member").alias("e"))
    return best.select("isbn", "e.payload")
