"""The catalog job, wired end to end over one folder of input tables.

``Catalog`` ties the steps together: list keys, the cache store, the saved
responses, the resolved payloads and the edition table.  The edition table is
written once per state of the input files and then read by every question, so the
JSON parsing and key resolution run one time, not once per question.  Replaced or
added input files lead to a new edition table.

Jobs that change tables keep to two rules:

* the store is append-only: new entries are the anti-join of candidates with
  what the store already holds, so a rerun, or a restart after a stop, adds
  nothing twice and never changes an old entry;
* derived tables are written once, behind a completion marker.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import enrich, normalize, recovery
from shelfspark.plans.workspace import fingerprint, materialize, path_exists, saved, workspace_path
from shelfspark.sources import responses
from shelfspark.sources.isbn_lists import ingest_isbn_lists
from shelfspark.streaming.keyed_table import KeyedTable
from shelfspark.sources.tables import BOOK_CACHE, DETAIL_RESPONSES, ISBN_LINES, LOOKUP_RESPONSES, CatalogTables

STORE_SCHEMA = "isbn string, payload string"
FEW_KEYS = 100_000  # a few MB: small enough to send to every task
MATCHED_SCHEMA = "seq bigint, isbn string, in_store boolean, payload string"


class AppendOnlyStore:
    """A cache store: a read-only base table plus an append-only table of additions."""

    def __init__(self, spark: SparkSession, base: DataFrame, additions_path: str):
        self.spark = spark
        self.base = base.select("isbn", "payload")
        self.additions_path = additions_path

    def additions(self) -> DataFrame:
        if path_exists(self.spark, self.additions_path):
            return self.spark.read.schema(STORE_SCHEMA).parquet(self.additions_path)
        return self.spark.createDataFrame([], STORE_SCHEMA)

    def current(self) -> DataFrame:
        """Every entry: the base rows unchanged, then the additions."""
        return self.base.unionByName(self.additions())

    def append(self, entries: DataFrame) -> None:
        """Append entries for ISBNs that the store does not hold."""
        entries.select("isbn", "payload").write.mode("append").parquet(self.additions_path)

    def add(self, candidates: DataFrame) -> None:
        """Append the candidates whose ISBN the store does not hold yet."""
        self.append(candidates.join(self.current().select("isbn"), "isbn", "left_anti"))


class Catalog:
    """Catalog inputs of one folder, as they are when first read, and everything derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = CatalogTables(spark, folder)

    # --- identities ------------------------------------------------------

    @cached_property
    def inputs_id(self) -> str:
        return self.tables.identity(ISBN_LINES, BOOK_CACHE, LOOKUP_RESPONSES, DETAIL_RESPONSES)

    @cached_property
    def store_id(self) -> str:
        """Identity of the base store table; what jobs add to a store belongs to its base."""
        return self.tables.identity(BOOK_CACHE)

    def table(self, name: str, *inputs: str) -> str:
        """Workspace path of a table derived from the named input tables, or from the four of the edition table."""
        return workspace_path(self.spark, f"{name}-{self.tables.identity(*inputs) if inputs else self.inputs_id}")

    # --- keys, store and responses --------------------------------------

    def keys(self) -> DataFrame:
        return ingest_isbn_lists(self.tables.isbn_lines)

    def stored(self) -> DataFrame:
        return self.tables.book_cache.select("isbn", "payload")

    def unwrapped(self) -> DataFrame:
        return responses.unwrap_lookups(self.spark, self.tables.lookup_responses)

    def merged(self) -> DataFrame:
        return enrich.merge_details(self.spark, self.unwrapped(), self.tables.detail_responses)

    def lookups_of(self, missing: DataFrame) -> DataFrame:
        """The lookup responses of the given ISBNs; the others are dropped before anything is parsed."""
        return self.tables.lookup_responses.join(missing.select("isbn"), "isbn", "left_semi")

    def resolved(self, missing: DataFrame) -> DataFrame:
        """``(isbn, payload)`` for the given ISBNs that are no longer pending."""
        unwrapped = responses.unwrap_lookups(self.spark, self.lookups_of(missing))
        return enrich.merge_details(self.spark, unwrapped, self.tables.detail_responses)

    def resolved_fields(self, missing: DataFrame) -> DataFrame:
        """As :meth:`resolved`, with ``seq`` of ``missing`` and the catalog fields as payload.

        Bodies are several times as large as these fields, so they are read before anything is shuffled.  Responses
        of other ISBNs are dropped before that if the keys are few; many keys would need a shuffle of all bodies for it.
        """
        few = missing.count() <= FEW_KEYS
        lookups = self.lookups_of(F.broadcast(missing)) if few else self.tables.lookup_responses
        unwrapped = responses.unwrap_lookups(self.spark, lookups, normalize.looked_up_fields).join(missing, "isbn")
        return enrich.merge_details(self.spark, unwrapped, self.tables.detail_responses, ("seq",), normalize.detail_fields)

    def resolved_until(self, missing: DataFrame, moment: str) -> DataFrame:
        """As :meth:`resolved`, with the responses fetched before ``moment`` only."""
        earlier = F.col("fetched_at") < F.lit(moment).cast("timestamp")
        unwrapped = responses.unwrap_lookups(self.spark, self.lookups_of(missing).where(earlier))
        return enrich.merge_details(self.spark, unwrapped, self.tables.detail_responses.where(earlier))

    def store_until(self, moment: str) -> DataFrame:
        """The store after an update at ``moment`` (a timestamp with its zone), as the first session that asks for it saved it.

        Later responses never change what was saved, so another session can start from it.
        """
        resolve = lambda: self.stored().unionByName(self.resolved_until(self.uncached(), moment))
        named = fingerprint([moment])
        return materialize(self.spark, self.table(f"store-until-{named}", ISBN_LINES, BOOK_CACHE), resolve, STORE_SCHEMA)

    def added_since(self, moment: str) -> DataFrame:
        """``(isbn, payload)`` that an update with all responses adds to the store saved for ``moment``."""
        return self.resolved(enrich.find_uncached_keys(self.keys(), self.store_until(moment)))

    def known_equivalents(self, keys: DataFrame) -> DataFrame:
        """``(isbn, payload)`` of the stored or looked-up ISBNs that spell one of ``keys`` in some way, listed or not."""
        looked_up = self.tables.lookup_responses.select("isbn").distinct().join(self.stored().select("isbn"), "isbn", "left_anti")
        stored = self.stored().join(recovery.equivalent_isbns(self.stored(), keys), "isbn", "left_semi")
        return saved(stored.unionByName(self.resolved(recovery.equivalent_isbns(looked_up, keys))), "known-equivalents")

    def uncached(self) -> DataFrame:
        return enrich.find_uncached_keys(self.keys(), self.stored())

    def store(self, name: str = "store") -> AppendOnlyStore:
        """The persistent store kept for this folder (base table plus additions)."""
        path = workspace_path(self.spark, f"{name}-{self.store_id}", "additions")
        return AppendOnlyStore(self.spark, self.stored(), path)

    def updated_store(self) -> AppendOnlyStore:
        """The store after adding the list keys it lacks and the responses resolve."""
        store = self.store()
        store.append(self.resolved(enrich.find_uncached_keys(self.keys(), store.current())))
        return store

    # --- editions --------------------------------------------------------

    def keyed_payloads(self, store: DataFrame) -> DataFrame:
        """``(isbn, seq, payload)`` for every distinct list key the store holds."""
        first = enrich.distinct_keys(self.keys()).select("isbn", F.col("first_seq").alias("seq"))
        return first.join(store.select("isbn", "payload"), "isbn", "inner")

    def matched_keys(self) -> DataFrame:
        """``(seq, isbn, in_store, payload)`` for every distinct list key, written once for these inputs."""
        first = enrich.distinct_keys(self.keys()).select("isbn", F.col("first_seq").alias("seq"))
        match = lambda: enrich.resolve_from_store(first, self.stored())
        return materialize(self.spark, self.table("matched-keys"), match, MATCHED_SCHEMA)

    def editions_plan(self) -> DataFrame:
        """Editions of all list keys, from the store or, for the keys it lacks, from the responses."""
        matched = self.matched_keys()
        missing = matched.where(~F.col("in_store")).select("isbn", "seq")
        held = matched.where("in_store").select("isbn", "seq", "payload")
        stored, looked_up = (normalize.editions_from_payloads(self.spark, p) for p in (held, self.resolved_fields(missing)))
        return stored.unionByName(looked_up)

    def editions_of(self, store: DataFrame) -> DataFrame:
        """Editions of the list keys that ``store`` holds."""
        return normalize.editions_from_payloads(self.spark, self.keyed_payloads(store))

    def editions_full(self) -> DataFrame:
        """The edition table with raw publish dates, written once for these inputs."""
        return materialize(self.spark, self.table("editions"), self.editions_plan, normalize.EDITION_SCHEMA)

    def editions(self) -> DataFrame:
        return self.editions_full().select(*normalize.EDITION_COLUMNS)

    def upsert_editions(self) -> DataFrame:
        """Keep an edition table current: add editions of newly stored keys, and follow the list where it changed.

        Rows of unchanged keys are not written again.
        """
        path = workspace_path(self.spark, f"edition-table-{self.store_id}")
        table = KeyedTable(self.spark, path, normalize.EDITION_SCHEMA, ("isbn",))
        if table.next_batch() == 0:
            table.apply(0, self.editions_of(self.stored()))
        batch = table.next_batch()
        held = table.before(batch)
        listed = enrich.distinct_keys(self.keys()).select("isbn", F.col("first_seq").alias("_seq"))
        moved = held.join(listed, "isbn").where("seq <> _seq").withColumn("seq", F.col("_seq")).drop("_seq")
        lacking = self.updated_store().current().join(held.select("isbn"), "isbn", "left_anti")
        unlisted = held.join(listed, "isbn", "left_anti")
        table.apply(batch, moved.unionByName(self.editions_of(lacking)), removed=unlisted)
        return table.now().select(*normalize.EDITION_COLUMNS)
