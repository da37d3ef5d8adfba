"""Reading the catalog's input tables.

The catalog job works from five tables stored as Parquet in one folder, each
under ``<folder>/<name>.parquet``:

``isbn_lines``        the ISBN list files, one row per text line
``lookup_responses``  saved responses of the lookup by ISBN
``detail_responses``  saved responses of the detail request by record key
``book_cache``        the cache store, one row per ISBN (NULL payload = known miss)
``cache_files``       exported cache files, one row per file

Readers select only the columns a job needs, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISBN_LINES = "isbn_lines"
LOOKUP_RESPONSES = "lookup_responses"
DETAIL_RESPONSES = "detail_responses"
BOOK_CACHE = "book_cache"
CACHE_FILES = "cache_files"


# Column types of the input tables; reading with a declared schema skips schema inference.
TABLE_SCHEMAS = {
    ISBN_LINES: "line_id bigint, list_name string, line_no bigint, line string",
    LOOKUP_RESPONSES: "response_id bigint, isbn string, fetched_at timestamp, http_status int, ok boolean, body string",
    DETAIL_RESPONSES: "response_id bigint, record_key string, fetched_at timestamp, http_status int, ok boolean, body string",
    BOOK_CACHE: "isbn string, payload string, cached_at timestamp",
    CACHE_FILES: "file_id bigint, file_name string, content string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` as a DataFrame (declared schema when the table is known)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class CatalogTables:
    """The input tables of one catalog folder, read lazily."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def isbn_lines(self) -> DataFrame:
        return self.read(ISBN_LINES).select("line_id", "list_name", "line_no", "line")

    @property
    def lookup_responses(self) -> DataFrame:
        return self.read(LOOKUP_RESPONSES).select("response_id", "isbn", "fetched_at", "http_status", "ok", "body")

    @property
    def detail_responses(self) -> DataFrame:
        return self.read(DETAIL_RESPONSES).select("response_id", "record_key", "fetched_at", "http_status", "ok", "body")

    @property
    def book_cache(self) -> DataFrame:
        return self.read(BOOK_CACHE).select("isbn", "payload", "cached_at")

    @property
    def cache_files(self) -> DataFrame:
        return self.read(CACHE_FILES).select("file_id", "file_name", "content")

    def identity(self, *names: str, growing: bool = False) -> str:
        """Digest of the files behind the named tables: their paths, sizes and modification times.

        Spark reduces the file listing to one value and reads no content.  With
        ``growing``, files inside a table's folder do not count, so the digest stays
        when such a table gains files and changes when a single-file table is replaced.
        """
        paths = [table_path(self.folder, name) for name in names]
        files = self.spark.read.format("binaryFile").load(paths)
        if growing:
            files = files.where(F.col("path").rlike(f"/({'|'.join(names)})[.]parquet$"))
        state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        return "-".join(str(x) for x in state.first())
