"""Streaming and store-writing jobs: same results as the batch jobs, and reruns change nothing."""

import pytest

from shelfspark.plans import queries as Q
from tests import brute_force
from tests.compare import rows_of, same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_isbn_lists_matches_batch_and_survives_rerun(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = rows_of(Q.ingest_isbn_lists(spark, path))
    assert not same_rows(rows_of(Q.stream_isbn_lists(spark, path)), expected)
    assert not same_rows(rows_of(Q.stream_isbn_lists(spark, path)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_lookup_outcomes_hourly(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = brute_force.source_answers(path)["stream_lookup_outcomes_hourly"]
    for _ in range(2):
        diff = same_rows(rows_of(Q.stream_lookup_outcomes_hourly(spark, path)), expected)
        assert not diff, diff


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_cache_imports_equals_batch_merge(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = brute_force.source_answers(path)["merge_imported_cache"]
    for _ in range(2):
        diff = same_rows(rows_of(Q.stream_cache_imports(spark, path)), expected)
        assert not diff, diff


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_store_updates_equals_update_store(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    expected = brute_force.source_answers(path)["update_store"]
    for _ in range(2):
        diff = same_rows(rows_of(Q.stream_store_updates(spark, path)), expected)
        assert not diff, diff


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_jobs_are_idempotent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    model = brute_force.source_answers(path)
    for _ in range(2):
        assert not same_rows(rows_of(Q.update_store(spark, path)), model["update_store"])
        assert not same_rows(rows_of(Q.merge_imported_cache(spark, path)), model["merge_imported_cache"])
