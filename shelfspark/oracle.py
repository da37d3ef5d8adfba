"""Reference SQL (DuckDB dialect) stating what some catalog jobs return.

Each statement reads the input tables as views named after them and returns
the job's columns.  The statements live beside the code of their jobs; this
module only names them.  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from shelfspark.functions.isbn import ISBN_FORMS_SQL
from shelfspark.operators import questions as Q
from shelfspark.operators.enrich import (
    FETCH_WORKLIST_SQL,
    FIRST_LINE_PER_KEY_SQL,
    LINES_WITH_STORED_PAYLOADS_SQL,
    MERGED_DETAILS_SQL,
    ORPHAN_DETAILS_SQL,
    RESOLUTION_STATUS_SQL,
    STALE_ENTRIES_SQL,
    UNCACHED_KEYS_SQL,
    UPDATED_STORE_SQL,
)
from shelfspark.operators.normalize import EDITIONS_SQL, FLAT_PAYLOADS_SQL, NON_EMPTY_PAYLOADS_SQL, PUBLISH_DATES_SQL
from shelfspark.operators.validate import PAYLOAD_PROBLEMS_SQL
from shelfspark.operators.works import SERIES_GAPS_SQL, SPLIT_TITLES_SQL
from shelfspark.sources.cache_files import (
    CACHE_CONFLICTS_SQL,
    IMPORTED_CACHE_SQL,
    REJECTED_CACHE_FILES_SQL,
    STORE_AFTER_IMPORT_SQL,
)
from shelfspark.sources.isbn_lists import DUPLICATE_KEYS_SQL, LIST_KEYS_SQL
from shelfspark.sources.responses import (
    DEDUP_LOOKUP_RESPONSES_SQL,
    DETAIL_ATTEMPTS_SQL,
    LOOKUP_ATTEMPTS_SQL,
    QUARANTINED_RESPONSES_SQL,
    UNWRAPPED_LOOKUPS_SQL,
)
from shelfspark.streaming.jobs import HOURLY_OUTCOMES_SQL

ORACLE_SQL: dict[str, str] = {
    "ingest_isbn_lists": LIST_KEYS_SQL,
    "validate_isbn_keys": ISBN_FORMS_SQL,
    "duplicate_keys_report": DUPLICATE_KEYS_SQL,
    "dedup_lookup_responses": DEDUP_LOOKUP_RESPONSES_SQL,
    "lookup_attempts_per_key": LOOKUP_ATTEMPTS_SQL,
    "detail_attempts_per_key": DETAIL_ATTEMPTS_SQL,
    "unwrap_lookups": UNWRAPPED_LOOKUPS_SQL,
    "quarantine_bad_responses": QUARANTINED_RESPONSES_SQL,
    "merge_details": MERGED_DETAILS_SQL,
    "update_store": UPDATED_STORE_SQL,
    "resolution_status": RESOLUTION_STATUS_SQL,
    "fetch_worklist": FETCH_WORKLIST_SQL,
    "orphan_detail_responses": ORPHAN_DETAILS_SQL,
    "find_uncached_keys": UNCACHED_KEYS_SQL,
    "resolve_from_store": LINES_WITH_STORED_PAYLOADS_SQL,
    "dedup_editions": FIRST_LINE_PER_KEY_SQL,
    "import_cache_files": IMPORTED_CACHE_SQL,
    "reject_cache_files": REJECTED_CACHE_FILES_SQL,
    "merge_imported_cache": STORE_AFTER_IMPORT_SQL,
    "cache_conflicts": CACHE_CONFLICTS_SQL,
    "stale_cache_entries": STALE_ENTRIES_SQL,
    "validate_payloads": PAYLOAD_PROBLEMS_SQL,
    "flatten_payloads": FLAT_PAYLOADS_SQL,
    "drop_empty_records": NON_EMPTY_PAYLOADS_SQL,
    "parse_publish_dates": PUBLISH_DATES_SQL,
    "build_editions": EDITIONS_SQL,
    "upsert_editions": EDITIONS_SQL,
    "distinct_titles": Q.DISTINCT_TITLES_SQL,
    "title_isbn_counts": Q.TITLE_ISBN_COUNTS_SQL,
    "top_title_by_isbns": Q.TOP_TITLE_BY_ISBNS_SQL,
    "count_missing_goodreads": Q.COUNT_MISSING_GOODREADS_SQL,
    "count_multi_author": Q.COUNT_MULTI_AUTHOR_SQL,
    "titles_missing_goodreads": Q.TITLES_MISSING_GOODREADS_SQL,
    "titles_multi_author": Q.TITLES_MULTI_AUTHOR_SQL,
    "median_pages": Q.MEDIAN_PAGES_SQL,
    "latest_edition": Q.LATEST_EDITION_SQL,
    "yearly_publication_counts": Q.YEARLY_PUBLICATION_COUNTS_SQL,
    "monthly_edition_counts": Q.MONTHLY_EDITION_COUNTS_SQL,
    "update_year_counts": Q.UPDATE_YEAR_COUNTS_SQL,
    "top_update_year": Q.TOP_UPDATE_YEAR_SQL,
    "latest_update_year": Q.LATEST_UPDATE_YEAR_SQL,
    "median_pages_by_title": Q.MEDIAN_PAGES_BY_TITLE_SQL,
    "top_publish_month": Q.TOP_PUBLISH_MONTH_SQL,
    "top_publish_month_by_title": Q.TOP_PUBLISH_MONTH_BY_TITLE_SQL,
    "latest_title": Q.LATEST_TITLE_SQL,
    "books_by_title": Q.BOOKS_BY_TITLE_SQL,
    "field_coverage": Q.FIELD_COVERAGE_SQL,
    "publisher_author_pair_counts": Q.PUBLISHER_AUTHOR_PAIR_COUNTS_SQL,
    "top_publisher_author_pair": Q.TOP_PUBLISHER_AUTHOR_PAIR_SQL,
    "author_title_counts": Q.AUTHOR_TITLE_COUNTS_SQL,
    "second_edition_of_top_author": Q.SECOND_EDITION_OF_TOP_AUTHOR_SQL,
    "second_title_of_top_author": Q.SECOND_TITLE_OF_TOP_AUTHOR_SQL,
    "editions_of_top_author": Q.EDITIONS_OF_TOP_AUTHOR_SQL,
    "author_second_editions": Q.AUTHOR_SECOND_EDITIONS_SQL,
    "top_pair_by_titles": Q.TOP_PAIR_BY_TITLES_SQL,
    "clean_publisher_names": Q.CLEAN_PUBLISHER_NAMES_SQL,
    "publisher_counts": Q.PUBLISHER_COUNTS_SQL,
    "publisher_title_counts": Q.PUBLISHER_TITLE_COUNTS_SQL,
    "publisher_name_variants": Q.PUBLISHER_NAME_VARIANTS_SQL,
    "publisher_profile": Q.PUBLISHER_PROFILE_SQL,
    "title_variants": Q.TITLE_VARIANTS_SQL,
    "edition_word_counts": Q.EDITION_WORD_COUNTS_SQL,
    "longest_words": Q.LONGEST_WORDS_SQL,
    "longest_word_matches": Q.LONGEST_WORD_MATCHES_SQL,
    "parse_dates_first_format": Q.PARSE_DATES_FIRST_FORMAT_SQL,
    "latest_edition_first_format": Q.LATEST_EDITION_FIRST_FORMAT_SQL,
    "top_publish_month_first_format": Q.TOP_PUBLISH_MONTH_FIRST_FORMAT_SQL,
    "author_profile": Q.AUTHOR_PROFILE_SQL,
    "approx_publisher_counts": Q.APPROX_PUBLISHER_COUNTS_SQL,
    "top_authors_by_titles": Q.TOP_AUTHORS_BY_TITLES_SQL,
    "publisher_yearly_counts": Q.PUBLISHER_YEARLY_COUNTS_SQL,
    "split_titles_by_author": SPLIT_TITLES_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "export_cache_files": UPDATED_STORE_SQL,
    "stream_editions": EDITIONS_SQL,
    "stream_isbn_lists": LIST_KEYS_SQL,
    "stream_lookup_outcomes_hourly": HOURLY_OUTCOMES_SQL,
    "stream_cache_imports": STORE_AFTER_IMPORT_SQL,
    "stream_store_updates": UPDATED_STORE_SQL,
}
