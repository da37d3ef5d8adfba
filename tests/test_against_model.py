"""Every catalog job against the plain-Python model of the same job.

The folders are the small samples and a copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from shelfspark.plans import queries as Q
from tests import brute_force
from tests.compare import rows_of, same_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]

EDITION_JOBS = sorted(
    [
        "distinct_titles", "title_isbn_counts", "top_title_by_isbns", "count_missing_goodreads", "count_multi_author",
        "titles_missing_goodreads", "titles_multi_author", "publisher_counts", "clean_publisher_names", "median_pages",
        "top_publish_month", "monthly_edition_counts", "latest_edition", "update_year_counts", "top_update_year",
        "latest_update_year", "author_title_counts", "second_edition_of_top_author", "second_title_of_top_author",
        "editions_of_top_author", "author_second_editions", "publisher_author_pair_counts", "top_publisher_author_pair",
        "top_pair_by_titles", "edition_word_counts", "longest_words", "longest_word_matches", "books_by_title",
        "latest_title", "median_pages_by_title", "top_publish_month_by_title", "publisher_title_counts",
        "title_variants", "publisher_name_variants", "publisher_profile", "author_profile",
        "yearly_publication_counts", "field_coverage", "parse_dates_first_format", "latest_edition_first_format",
        "top_publish_month_first_format", "build_editions", "split_titles_by_author", "series_gaps",
    ]
)

SOURCE_JOBS = sorted(
    [
        "ingest_isbn_lists", "validate_isbn_keys", "duplicate_keys_report", "find_uncached_keys", "resolve_from_store",
        "dedup_editions", "merge_details", "unwrap_lookups", "update_store", "fetch_worklist", "resolution_status",
        "stale_cache_entries", "lookup_attempts_per_key", "detail_attempts_per_key", "dedup_lookup_responses",
        "quarantine_bad_responses", "orphan_detail_responses", "flatten_payloads", "drop_empty_records",
        "parse_publish_dates", "validate_payloads", "reject_cache_files", "import_cache_files", "merge_imported_cache",
        "cache_conflicts", "export_cache_files", "store_snapshot_diff", "resolve_equivalent_isbns", "recover_failed_lookups",
        "failed_lookup_waits", "compact_response_logs", "lookup_history",
    ]
)

_cache = {}


def model(kind, folder):
    if (kind, folder) not in _cache:
        fn = brute_force.answers if kind == "editions" else brute_force.source_answers
        _cache[(kind, folder)] = fn(folder)
    return _cache[(kind, folder)]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", EDITION_JOBS)
def test_edition_job(spark, data_dir, folder, job):
    path = f"{data_dir}/{folder}"
    diff = same_rows(rows_of(getattr(Q, job)(spark, path)), model("editions", path)[job])
    assert not diff, diff


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", SOURCE_JOBS)
def test_source_job(spark, data_dir, folder, job):
    path = f"{data_dir}/{folder}"
    diff = same_rows(rows_of(getattr(Q, job)(spark, path)), model("sources", path)[job])
    assert not diff, diff
