"""ISBN list files as ordered lookup keys.

A list file holds one ISBN per line, padded with all kinds of white space.
Lines that are blank after stripping are skipped; repeats are kept, and
``seq`` (the line identity) keeps the list order.  No format check is made
here: :mod:`shelfspark.functions.isbn` classifies keys separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import strip_space
from shelfspark.operators.ordering import with_running_total
from shelfspark.plans.workspace import ensure_checkpoint_dir

LINE_COLUMNS = ("line_id", "list_name", "line_no", "line")


def decode_path(uri: Column) -> Column:
    """The plain path of a percent-encoded file URI; a literal ``+`` stays ``+``."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, list_name, line_no, line)`` for every line of the list files under ``folder``.

    Files are UTF-8 text read in parallel splits; only ``\\n`` ends a line, so
    a carriage return before it stays part of the line, and a final newline
    adds no empty line.  ``list_name`` is the file's path below ``folder``
    (a plain path, not a URI);
    ``line_no`` counts from 1 within a file; ``line_id`` counts from 0 in list
    order (file name, then line).

    Rows of one file split arrive in order, so a line's number is the lines of
    the file's earlier splits plus its place in its own split, and its id is
    the lines of all earlier splits, in (file, split start) order, plus that
    place.  The scan is checkpointed first so that row ids stay fixed if a task
    is retried.  Only the table of split offsets, one row per split, is
    sorted, by a distributed running total; the lines themselves are never
    shuffled or sorted.
    The planner joins the offsets back by broadcast when their measured size
    allows and by a sort-merge join otherwise.
    """
    ensure_checkpoint_dir(spark)
    scan = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    tagged = scan.select(
        F.col("value").alias("line"),
        decode_path(F.col("_metadata.file_path")).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    splits = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    in_lists = with_running_total(splits, [F.col("_path"), F.col("_block")], "_n", "_in_lists")
    file_start = Window.partitionBy("_path")
    offsets = in_lists.select(
        "_path",
        "_block",
        "_first",
        "_in_lists",
        (F.col("_in_lists") - F.min("_in_lists").over(file_start)).alias("_in_file"),
    )
    root = folder.rstrip("/") + "/"
    place = F.col("_mid") - F.col("_first")
    return tagged.join(offsets, ["_path", "_block"]).select(
        (F.col("_in_lists") + place).alias("line_id"),
        F.substring_index(F.col("_path"), root, -1).alias("list_name"),
        (F.col("_in_file") + place + 1).alias("line_no"),
        "line",
    )


def keys_from_lines(lines: DataFrame) -> DataFrame:
    """``(seq, isbn, line)``: one row per non-blank line, the key stripped of white space."""
    stripped = lines.select(
        F.col("line_id").alias("seq"),
        strip_space(F.col("line")).alias("isbn"),
        F.col("line"),
    )
    return stripped.filter(F.col("isbn") != "")


def ingest_isbn_lists(lines: DataFrame) -> DataFrame:
    """``(seq, isbn)`` lookup keys in list order, repeats kept."""
    return keys_from_lines(lines).select("seq", "isbn")


# DuckDB SQL over the isbn_lines table: the stripped, non-blank list keys in list order.
LIST_KEYS_SQL = r"""
SELECT seq, isbn
FROM (
    SELECT line_id AS seq,
           regexp_replace(line, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS isbn
    FROM isbn_lines
)
WHERE isbn <> ''
"""

# DuckDB SQL over the isbn_lines table: keys on two or more lines, with their raw spellings.
DUPLICATE_KEYS_SQL = r"""
WITH keys AS (
    SELECT line_id AS seq, line,
           regexp_replace(line, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS isbn
    FROM isbn_lines
)
SELECT isbn, count(*) AS n_lines, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT line) AS n_raw_variants
FROM keys
WHERE isbn <> ''
GROUP BY isbn
HAVING count(*) >= 2
"""
