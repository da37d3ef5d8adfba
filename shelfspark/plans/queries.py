"""Catalog jobs as functions of ``(spark, folder)``.

``folder`` holds the input tables (see :mod:`shelfspark.sources.tables`).
Each function returns a DataFrame; jobs whose purpose is to write a table
write it to the session's workspace and return what they wrote.  The
questions read the edition table, which is written once per set of inputs
and shared by all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.isbn import isbn_form
from shelfspark.operators import enrich, normalize, questions, recovery, works
from shelfspark.plans.catalog import Catalog
from shelfspark.plans.workspace import fingerprint, materialize, workspace_path
from shelfspark.sources import cache_export, cache_files, responses
from shelfspark.sources.isbn_lists import ingest_isbn_lists as _ingest, keys_from_lines
from shelfspark.sources.tables import CACHE_FILES, DETAIL_RESPONSES, ISBN_LINES, LOOKUP_RESPONSES, CatalogTables
from shelfspark.streaming import jobs as S
from shelfspark.operators.validate import payload_problems


def _editions(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).editions()


# --- list keys ----------------------------------------------------------------


def ingest_isbn_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(CatalogTables(spark, folder).isbn_lines)


def validate_isbn_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = _ingest(CatalogTables(spark, folder).isbn_lines)
    per_key = keys.groupBy("isbn").agg(F.count(F.lit(1)).alias("n_lines"))
    return per_key.select("isbn", "n_lines", isbn_form(F.col("isbn")).alias("form"))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    keys = keys_from_lines(CatalogTables(spark, folder).isbn_lines)
    per_key = keys.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    variants = keys.select("isbn", "line").distinct().groupBy("isbn").agg(F.count(F.lit(1)).alias("n_raw_variants"))
    return per_key.filter(F.col("n_lines") >= 2).join(variants, "isbn").select(
        "isbn", "n_lines", "first_seq", "last_seq", "n_raw_variants"
    )


# --- responses ----------------------------------------------------------------


def dedup_lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return materialize(
        spark, catalog.table("lookup-log"), lambda: responses.dedup_responses(catalog.tables.lookup_responses)
    )


def lookup_attempts_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return responses.attempts_per_key(CatalogTables(spark, folder).lookup_responses, "isbn")


def detail_attempts_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return responses.attempts_per_key(CatalogTables(spark, folder).detail_responses, "record_key")


def failed_lookup_waits(spark: SparkSession, folder: str) -> DataFrame:
    return responses.failed_lookup_waits(CatalogTables(spark, folder).lookup_responses)


def lookup_history(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    history = lambda: responses.lookup_history(spark, catalog.tables.lookup_responses)
    return materialize(spark, catalog.table("lookup-history", LOOKUP_RESPONSES), history)


def compact_response_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Write both response logs without the responses that nothing needs any more, and list what was kept."""
    catalog = Catalog(spark, folder)
    lookups, details = catalog.tables.lookup_responses, catalog.tables.detail_responses
    logs = [
        ("lookup", "isbn", lookups, responses.usable_lookups(spark, lookups)),
        ("detail", "record_key", details, responses.usable_details(spark, details)),
    ]
    kept = []
    for name, key, rows, usable in logs:
        compact = materialize(spark, catalog.table(f"compact-{name}-log"), lambda: responses.needed_responses(rows, key, usable))
        kept.append(compact.select(F.lit(name).alias("log"), "response_id", F.col(key).alias("requested")))
    return kept[0].union(kept[1])


def unwrap_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).unwrapped()


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return materialize(
        spark,
        catalog.table("quarantine"),
        lambda: responses.quarantine_bad_responses(spark, catalog.tables.lookup_responses),
    )


def orphan_detail_responses(spark: SparkSession, folder: str) -> DataFrame:
    tables = CatalogTables(spark, folder)
    mentioned = responses.mentioned_record_keys(spark, tables.lookup_responses, tables.book_cache)
    return enrich.orphan_detail_responses(tables.detail_responses, mentioned)


# --- store and enrichment -------------------------------------------------------


def find_uncached_keys(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return enrich.find_uncached_keys(catalog.keys(), catalog.stored())


def resolve_from_store(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return enrich.resolve_from_store(catalog.keys(), catalog.stored())


def dedup_editions(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return catalog.matched_keys().select("isbn", "seq", "in_store", "payload")


def merge_details(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).merged()


def update_store(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).updated_store().current()


def fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    lookups = catalog.lookups_of(catalog.uncached())
    unwrapped = responses.unwrap_lookups(spark, lookups)
    return enrich.fetch_worklist(
        spark, catalog.keys(), catalog.stored(), lookups, unwrapped, catalog.tables.detail_responses
    )


def resolution_status(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return enrich.resolution_status(catalog.keys(), catalog.stored(), catalog.resolved(catalog.uncached()))


def stale_cache_entries(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return enrich.stale_cache_entries(catalog.stored(), catalog.merged())


def store_snapshot_diff(spark: SparkSession, folder: str, moment: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """Entries that an update with all responses adds to the store saved for ``moment``."""
    return Catalog(spark, folder).added_since(moment)


def resolve_equivalent_isbns(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    keys = catalog.keys().select("isbn").distinct()
    return recovery.resolve_equivalent_isbns(keys, catalog.known_equivalents(keys))


def recover_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    misses = catalog.updated_store().current().where("payload IS NULL")
    return recovery.recover_failed_lookups(spark, misses, catalog.tables.lookup_responses, catalog.tables.detail_responses)


# --- cache files ----------------------------------------------------------------


def import_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    tables = CatalogTables(spark, folder)
    catalog = Catalog(spark, folder)
    materialize(spark, catalog.table("rejected-cache-files", CACHE_FILES), lambda: cache_files.rejected_cache_files(spark, tables.cache_files))
    return materialize(spark, catalog.table("imported-cache", CACHE_FILES), lambda: cache_files.import_cache_files(spark, tables.cache_files))


def reject_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    return cache_files.rejected_cache_files(spark, CatalogTables(spark, folder).cache_files)


def cache_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    tables = CatalogTables(spark, folder)
    return cache_files.cache_conflicts(spark, tables.cache_files, tables.book_cache)


def merge_imported_cache(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    store = catalog.store("imported-store")
    store.add(cache_files.import_cache_files(spark, catalog.tables.cache_files))
    return store.current()


def export_cache_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the updated store as cache files, list what can't be written, and return what the files hold."""
    catalog = Catalog(spark, folder)
    store, path = catalog.updated_store().current(), workspace_path(spark, f"exported-cache-{catalog.store_id}")
    cache_export.export_cache_files(store, f"{path}/files")
    cache_export.rejected_entries(store).write.mode("overwrite").parquet(f"{path}/rejected")
    exported = cache_files.cache_file_entries(spark, cache_export.exported_files(spark, f"{path}/files"))
    return exported.select("isbn", "payload")


# --- normalization --------------------------------------------------------------


def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.flatten_payloads(spark, CatalogTables(spark, folder).book_cache)


def drop_empty_records(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.flatten_payloads(spark, CatalogTables(spark, folder).book_cache, drop_empty=True)


def parse_publish_dates(spark: SparkSession, folder: str) -> DataFrame:
    flat = flatten_payloads(spark, folder)
    return normalize.with_parsed_dates(flat).select("isbn", "publish_date", "publish_precision", "last_modified")


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    return materialize(spark, catalog.table("payload-problems"), lambda: payload_problems(spark, catalog.stored()))


def build_editions(spark: SparkSession, folder: str) -> DataFrame:
    return _editions(spark, folder)


def upsert_editions(spark: SparkSession, folder: str) -> DataFrame:
    return Catalog(spark, folder).upsert_editions()


def parse_dates_first_format(spark: SparkSession, folder: str) -> DataFrame:
    full = Catalog(spark, folder).editions_full()
    return questions.first_format_dates(full).select("isbn", "publish_date", "publish_precision")


# --- questions over the edition table --------------------------------------------


def distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return questions.distinct_titles(_editions(spark, folder))


def top_title_by_isbns(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_title_by_isbns(_editions(spark, folder))


def title_isbn_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.title_isbn_counts(_editions(spark, folder))


def count_missing_goodreads(spark: SparkSession, folder: str) -> DataFrame:
    return questions.count_missing_goodreads(_editions(spark, folder))


def count_multi_author(spark: SparkSession, folder: str) -> DataFrame:
    return questions.count_multi_author(_editions(spark, folder))


def titles_missing_goodreads(spark: SparkSession, folder: str) -> DataFrame:
    return questions.titles_missing_goodreads(_editions(spark, folder))


def titles_multi_author(spark: SparkSession, folder: str) -> DataFrame:
    return questions.titles_multi_author(_editions(spark, folder))


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    return questions.title_variants(_editions(spark, folder))


def books_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return questions.books_by_title(_editions(spark, folder))


def latest_title(spark: SparkSession, folder: str) -> DataFrame:
    return questions.latest_title(_editions(spark, folder))


def median_pages(spark: SparkSession, folder: str) -> DataFrame:
    return questions.median_pages(_editions(spark, folder))


def median_pages_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return questions.median_pages_by_title(_editions(spark, folder))


def monthly_edition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.monthly_edition_counts(_editions(spark, folder))


def top_publish_month(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_publish_month(_editions(spark, folder))


def top_publish_month_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_publish_month_by_title(_editions(spark, folder))


def latest_edition(spark: SparkSession, folder: str) -> DataFrame:
    return questions.latest_edition(_editions(spark, folder))


def yearly_publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.yearly_publication_counts(_editions(spark, folder))


def update_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.update_year_counts(_editions(spark, folder))


def top_update_year(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_update_year(_editions(spark, folder))


def latest_update_year(spark: SparkSession, folder: str) -> DataFrame:
    return questions.latest_update_year(_editions(spark, folder))


def latest_edition_first_format(spark: SparkSession, folder: str) -> DataFrame:
    return questions.latest_edition_first_format(Catalog(spark, folder).editions_full())


def top_publish_month_first_format(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_publish_month_first_format(Catalog(spark, folder).editions_full())


def clean_publisher_names(spark: SparkSession, folder: str) -> DataFrame:
    return questions.clean_publisher_names(_editions(spark, folder))


def publisher_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_counts(_editions(spark, folder))


def publisher_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_title_counts(_editions(spark, folder))


def publisher_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_name_variants(_editions(spark, folder))


def publisher_profile(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_profile(_editions(spark, folder))


def author_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.author_title_counts(_editions(spark, folder))


def second_edition_of_top_author(spark: SparkSession, folder: str) -> DataFrame:
    return questions.second_edition_of_top_author(_editions(spark, folder))


def second_title_of_top_author(spark: SparkSession, folder: str) -> DataFrame:
    return questions.second_title_of_top_author(_editions(spark, folder))


def editions_of_top_author(spark: SparkSession, folder: str) -> DataFrame:
    return questions.editions_of_top_author(_editions(spark, folder))


def author_second_editions(spark: SparkSession, folder: str) -> DataFrame:
    return questions.author_second_editions(_editions(spark, folder))


def author_profile(spark: SparkSession, folder: str) -> DataFrame:
    return questions.author_profile(_editions(spark, folder))


def publisher_author_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_author_pair_counts(_editions(spark, folder))


def top_publisher_author_pair(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_publisher_author_pair(_editions(spark, folder))


def top_pair_by_titles(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_pair_by_titles(_editions(spark, folder))


def edition_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.edition_word_counts(_editions(spark, folder))


def split_titles_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return works.split_titles_by_author(_editions(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return works.series_gaps(_editions(spark, folder))


def longest_words(spark: SparkSession, folder: str) -> DataFrame:
    return questions.longest_words(_editions(spark, folder))


def longest_word_matches(spark: SparkSession, folder: str) -> DataFrame:
    return questions.longest_word_matches(_editions(spark, folder))


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return questions.field_coverage(_editions(spark, folder))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return questions.approx_distinct_titles(_editions(spark, folder))


def approx_median_pages(spark: SparkSession, folder: str) -> DataFrame:
    return questions.approx_median_pages(_editions(spark, folder))


def approx_publisher_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.approx_publisher_counts(_editions(spark, folder))


def top_authors_by_titles(spark: SparkSession, folder: str) -> DataFrame:
    return questions.top_authors_by_titles(_editions(spark, folder))


def publisher_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return questions.publisher_yearly_counts(_editions(spark, folder))



# --- streaming jobs ----------------------------------------------------------------


def _stream_home(spark: SparkSession, folder: str, job: str, *inputs: str) -> str:
    """Where a stream over the named tables keeps its progress and output between sessions."""
    files = CatalogTables(spark, folder).identity(*inputs, growing=True)
    return workspace_path(spark, f"{job}-{fingerprint([folder, files])}")


def stream_isbn_lists(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, folder, "stream-isbn-lists", ISBN_LINES)
    lines = S.stream_table(spark, folder, ISBN_LINES)
    return S.stream_isbn_lists(spark, lines, f"{home}/keys", f"{home}/checkpoint")


def stream_lookup_outcomes_hourly(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, folder, "stream-lookup-outcomes", LOOKUP_RESPONSES)
    lookups = S.stream_table(spark, folder, LOOKUP_RESPONSES)
    return S.stream_lookup_outcomes_hourly(spark, lookups, f"{home}/hourly", f"{home}/checkpoint")


def stream_cache_imports(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, folder, "stream-cache-imports", CACHE_FILES)
    files = S.stream_table(spark, folder, CACHE_FILES)
    store = CatalogTables(spark, folder).book_cache
    return S.stream_cache_imports(spark, files, store, f"{home}/state", f"{home}/checkpoint")


def stream_store_updates(spark: SparkSession, folder: str) -> DataFrame:
    home = _stream_home(spark, folder, "stream-store-updates", LOOKUP_RESPONSES, DETAIL_RESPONSES)
    catalog = Catalog(spark, folder)
    lookups = S.stream_table(spark, folder, LOOKUP_RESPONSES)
    details = S.stream_table(spark, folder, DETAIL_RESPONSES)
    return S.stream_store_updates(
        spark, lookups, details, catalog.keys(), catalog.stored(), f"{home}/state", f"{home}/checkpoint"
    )


def stream_editions(spark: SparkSession, folder: str) -> DataFrame:
    catalog = Catalog(spark, folder)
    home = _stream_home(spark, folder, f"stream-editions-{catalog.store_id}", ISBN_LINES, LOOKUP_RESPONSES, DETAIL_RESPONSES)
    arriving = [S.stream_table(spark, folder, name) for name in (ISBN_LINES, LOOKUP_RESPONSES, DETAIL_RESPONSES)]
    return S.stream_editions(spark, *arriving, catalog.stored(), f"{home}/state", f"{home}/checkpoint")
