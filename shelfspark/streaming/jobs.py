"""Structured Streaming versions of the catalog's incremental jobs.

Each job reads an input table as a file stream, keeps its progress in a
checkpoint folder, and writes its output so that a restart from the
checkpoint neither loses nor duplicates anything:

* list keys go to a file sink, whose commit log makes each line appear once;
* hourly lookup outcomes are a stateful aggregation: ``dropDuplicates`` on
  ``response_id`` keeps every response counted once however late or often it
  is redelivered, and the complete result replaces the output each batch;
* imported entries, resolved keys and editions are tables with one row per key
  (:mod:`shelfspark.streaming.keyed_table`).  A batch changes only the keys that it concerns, and the
  greatest ``file_id`` or the decisive response stands, so batch order and batch splits do not matter.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduler would run these jobs periodically; with a processing-time
trigger the same queries run continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfspark.functions import json as J
from shelfspark.operators import enrich, normalize
from shelfspark.sources import cache_files, responses
from shelfspark.sources.isbn_lists import keys_from_lines
from shelfspark.sources.tables import read_table
from shelfspark.streaming.keyed_table import KeyedTable


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table of ``folder`` as a file stream with the table's own schema.

    The path is given as a one-character glob so that a table stored as a
    single Parquet file streams the same way as a folder of files.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process all available input from the last checkpoint, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path else query.start()
    handle.awaitTermination()


# --- list keys ----------------------------------------------------------------


def stream_isbn_lists(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append the keys of newly arrived list lines to ``output``; return the keys table."""
    keys = keys_from_lines(lines).select("seq", "isbn")
    run_until_caught_up(keys.writeStream.format("parquet").outputMode("append"), checkpoint, output)
    return spark.read.parquet(output)


# --- hourly lookup outcomes ---------------------------------------------------


def hour_of(ts) -> F.Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def stream_lookup_outcomes_hourly(spark: SparkSession, lookups: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Maintain ``(hour, ok, n)`` over the lookup stream, each response counted once."""
    counts = (
        lookups.select("response_id", "fetched_at", "ok")
        .dropDuplicates(["response_id"])
        .groupBy(hour_of(F.col("fetched_at")).alias("hour"), "ok")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def replace_output(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(replace_output), checkpoint)
    return spark.read.parquet(output)



# DuckDB SQL over lookup_responses: distinct responses per UTC hour and outcome.
HOURLY_OUTCOMES_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour, ok, count(DISTINCT response_id) AS n
FROM lookup_responses
GROUP BY 1, 2
"""

# --- cache imports ------------------------------------------------------------


def stream_cache_imports(spark: SparkSession, files: DataFrame, store: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Import arriving cache files; return the store with the imported entries it lacked.

    The greatest file that holds an ISBN gives its payload, in whatever order files arrive.
    """
    imported = KeyedTable(spark, f"{state}/imported", "isbn string, payload string, file_id bigint", ("isbn",))
    rejected = KeyedTable(spark, f"{state}/rejected", "file_id bigint, file_name string", ("file_id",))

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        held = imported.before(batch_id).select("isbn", F.col("file_id").alias("held_from"))
        arrived = cache_files.import_cache_files(spark, batch).join(held, "isbn", "left")
        imported.apply(batch_id, arrived.where("held_from IS NULL OR held_from < file_id"))
        rejected.before(batch_id)
        rejected.apply(batch_id, cache_files.rejected_cache_files(spark, batch))

    run_until_caught_up(files.writeStream.foreachBatch(import_batch), checkpoint)
    return enrich.store_after_update(store, imported.now())


# --- resolving keys while their list lines and responses arrive -------------------


_LINE, _LOOKUP, _DETAIL = "line", "lookup", "detail"
# What is known of a key: the smallest id of its list lines, or its decisive response.  Of two rows, the one
# with the greater time and number stands; a line counts with its negated id.
_KNOWN = "kind string, key string, time timestamp, number bigint, ok boolean, text string, record_key string"


def line_events(lines: DataFrame) -> DataFrame:
    """List lines as events of their keys."""
    keys = keys_from_lines(lines)
    return _events(keys, _LINE, F.col("isbn"), F.lit(None).cast("timestamp"), -F.col("seq"), F.lit(True), F.lit(None).cast("string"))


def lookup_events(lookups: DataFrame) -> DataFrame:
    return _response_events(lookups, _LOOKUP, "isbn")


def detail_events(details: DataFrame) -> DataFrame:
    return _response_events(details, _DETAIL, "record_key")


def _response_events(rows: DataFrame, kind: str, key: str) -> DataFrame:
    return _events(rows, kind, F.col(key), F.col("fetched_at"), F.col("response_id"), F.col("ok"), F.col("body"))


def _events(rows: DataFrame, kind: str, *values: Column) -> DataFrame:
    names = ("key", "time", "number", "ok", "text")
    return rows.select(F.lit(kind).alias("kind"), *[v.alias(n) for v, n in zip(values, names)])


class ArrivingCatalog:
    """What has arrived for every key, and which ISBNs a batch of events concerns."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.known = KeyedTable(spark, f"{state}/known", _KNOWN, ("kind", "key"))

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        """Keeps the events that change what is known; copies and late, older responses don't."""
        order = F.struct("time", "number")
        best = batch.groupBy("kind", "key").agg(F.max_by(F.struct("time", "number", "ok", "text"), order).alias("e"))
        best = best.select("kind", "key", "e.*")
        held = self.known.before(batch_id).select("kind", "key", order.alias("held"))
        news = best.join(held, ["kind", "key"], "left").where(F.col("held").isNull() | (F.col("held") < order)).drop("held")
        lookups = news.where(F.col("kind") == _LOOKUP).select(
            F.col("key").alias("isbn"), F.col("time").alias("fetched_at"), F.col("number").alias("response_id"), "ok", F.col("text").alias("body")
        )
        unwrapped = responses.unwrap_each(self.spark, lookups)
        with J.last_member_wins(self.spark):
            named = unwrapped.select("*", *enrich.record_key_of())
        unwrapped = named.select(
            F.lit(_LOOKUP).alias("kind"), F.col("isbn").alias("key"), F.col("fetched_at").alias("time"),
            F.col("response_id").alias("number"), F.lit(True).alias("ok"), F.col("payload").alias("text"), "record_key",
        )
        others = news.where(F.col("kind") != _LOOKUP).withColumn("record_key", F.lit(None).cast("string"))
        self.known.apply(batch_id, unwrapped.unionByName(others))

    def _now(self, batch_id: int, kind: str) -> DataFrame:
        return self.known.at(batch_id).where(F.col("kind") == kind)

    def concerned(self, batch_id: int) -> DataFrame:
        """``isbn`` of every key whose line, lookup or detail this batch changed."""
        news = self.known.changed_in(batch_id)
        own = news.where(F.col("kind") != _DETAIL).select(F.col("key").alias("isbn"))
        details = news.where(F.col("kind") == _DETAIL).select(F.col("key").alias("record_key"))
        through_detail = self._now(batch_id, _LOOKUP).join(details, "record_key", "left_semi").select(F.col("key").alias("isbn"))
        return own.union(through_detail).distinct()

    def resolved(self, isbns: DataFrame, batch_id: int) -> DataFrame:
        """``(isbn, payload)`` of those of ``isbns`` whose responses have arrived, NULL for a miss."""
        lookups = self._now(batch_id, _LOOKUP).withColumnRenamed("key", "isbn").join(isbns, "isbn", "left_semi")
        details = self._now(batch_id, _DETAIL).select(
            F.col("key").alias("record_key"), F.col("number").alias("response_id"), F.col("time").alias("fetched_at"),
            F.lit(None).cast("int").alias("http_status"), "ok", F.col("text").alias("body"),
        )
        details = details.join(lookups.select("record_key"), "record_key", "left_semi")
        return enrich.merge_details(self.spark, lookups.select("isbn", F.col("text").alias("payload")), details)

    def listed(self, isbns: DataFrame, batch_id: int) -> DataFrame:
        """``(isbn, seq)`` of those of ``isbns`` that a list line has named."""
        lines = self._now(batch_id, _LINE).select(F.col("key").alias("isbn"), (-F.col("number")).alias("seq"))
        return lines.join(isbns, "isbn", "left_semi")


def stream_store_updates(
    spark: SparkSession,
    lookups: DataFrame,
    details: DataFrame,
    keys: DataFrame,
    store: DataFrame,
    state: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the store current while lookup and detail responses stream in.

    A table of resolved ISBNs follows the responses: each batch resolves only the ISBNs that
    its responses concern.  The returned store has the entries of listed keys that ``store`` lacks.
    """
    arriving = ArrivingCatalog(spark, state)
    entries = KeyedTable(spark, f"{state}/entries", "isbn string, payload string", ("isbn",))

    def update(batch: DataFrame, batch_id: int) -> None:
        arriving.accept(batch, batch_id)
        entries.before(batch_id)
        concerned = arriving.concerned(batch_id)
        entries.apply(batch_id, arriving.resolved(concerned, batch_id), removed=concerned)

    events = lookup_events(lookups).unionByName(detail_events(details))
    run_until_caught_up(events.writeStream.foreachBatch(update), checkpoint)
    return enrich.store_after_update(store, enrich.new_store_entries(keys, store, entries.now()))


def stream_editions(
    spark: SparkSession,
    lines: DataFrame,
    lookups: DataFrame,
    details: DataFrame,
    store: DataFrame,
    state: str,
    checkpoint: str,
) -> DataFrame:
    """Keep the edition table current while list lines, lookups and details stream in.

    Each batch derives the editions of the keys that it concerns anew, and adds, changes or removes
    their rows.  ``store`` is static, and its payloads stand whatever the responses say.
    """
    arriving = ArrivingCatalog(spark, state)
    editions = KeyedTable(spark, f"{state}/editions", normalize.EDITION_SCHEMA, ("isbn",))

    def update(batch: DataFrame, batch_id: int) -> None:
        arriving.accept(batch, batch_id)
        editions.before(batch_id)
        concerned = arriving.concerned(batch_id)
        listed = arriving.listed(concerned, batch_id)
        held = listed.join(store.select("isbn", "payload"), "isbn")
        missing = listed.join(store.select("isbn"), "isbn", "left_anti")
        fresh = missing.join(arriving.resolved(missing.select("isbn"), batch_id), "isbn")
        payloads = held.unionByName(fresh).select("isbn", "seq", "payload")
        editions.apply(batch_id, normalize.editions_from_payloads(spark, payloads), removed=concerned)

    events = line_events(lines).unionByName(lookup_events(lookups)).unionByName(detail_events(details))
    run_until_caught_up(events.writeStream.foreachBatch(update), checkpoint)
    return editions.now().select(*normalize.EDITION_COLUMNS)
