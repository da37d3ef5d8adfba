"""Writing a store as keyed JSON cache files.

Every file is one JSON object that maps ISBNs to payloads, so
:mod:`shelfspark.sources.cache_files` and any other JSON reader can take it.  Entries are dealt over files by a
hash.  A file is written member by member from sorted rows, and so no task ever holds
one as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions import json as J
from shelfspark.plans.workspace import current_folder, replace_folder

FILE_BYTES = 32 << 20


def rejected_entries(store: DataFrame) -> DataFrame:
    """Entries of ``store`` whose payload is text other than one JSON object."""
    return _checked(store).where("NOT _valid").drop("_valid")


def _checked(store: DataFrame) -> DataFrame:
    with J.last_member_wins(store.sparkSession):
        valid = F.col("payload").isNull() | J.parse_object(F.col("payload")).isNotNull()
        out = store.select("isbn", "payload", valid.alias("_valid"))
    return out


def _members(store: DataFrame, file_bytes: int) -> DataFrame:
    """``file`` and ``line``: the text of the files, line by line and in order within each."""
    entries = _checked(store).where("_valid")
    size = entries.agg(F.coalesce(F.sum(F.octet_length("isbn") + F.coalesce(F.octet_length("payload"), F.lit(4)) + 6), F.lit(0))).first()[0]
    file = F.pmod(F.xxhash64("isbn"), F.lit(size // file_bytes + 1))
    in_file = Window.partitionBy("file").orderBy("isbn")
    # The text of an array with one string, without its brackets, is the string as JSON.
    name = F.regexp_replace(F.to_json(F.array("isbn")), r"\A\[|\]\z", "")
    placed = entries.withColumn("file", file).select(
        "file",
        F.concat(name, F.lit(": "), F.coalesce("payload", F.lit("null"))).alias("member"),
        F.lag("isbn").over(in_file).isNull().alias("first"),
        F.lead("isbn").over(in_file).isNull().alias("last"),
    )
    opened = F.when(F.col("first"), F.lit("{\n")).otherwise(F.lit(""))
    closed = F.when(F.col("last"), F.lit("\n}")).otherwise(F.lit(","))
    return placed.select("file", F.concat(opened, "member", closed).alias("line"))


def export_cache_files(store: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes ``store`` (``isbn``, ``payload``) as cache files of about ``file_bytes``, in place of the export before.

    Entries that :func:`rejected_entries` gives are left out.  The files of the last complete export lie in ``current_folder``
    of ``path``.
    """
    write = lambda place: _members(store, file_bytes).write.partitionBy("file").mode("overwrite").text(place)
    replace_folder(store.sparkSession, path, write)


def exported_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, file_name, content)`` of the files of the last complete export under ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], "file_id bigint, file_name string, content string")
    path = F.col("_metadata.file_path")
    file_id = F.regexp_extract(path, r"/file=([0-9]+)/", 1).try_cast("bigint")
    files = spark.read.text(folder, wholetext=True)
    return files.select(file_id.alias("file_id"), path.alias("file_name"), F.col("value").alias("content"))
