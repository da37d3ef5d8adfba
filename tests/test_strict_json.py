"""Text that is not exactly one JSON object, and objects of unusual size.  All records are made up for the tests."""

import pytest

from shelfspark.operators.enrich import stale_cache_entries
from shelfspark.operators.validate import payload_problems
from shelfspark.sources.cache_files import cache_conflicts, cache_file_entries, rejected_cache_files

LONG = "x" * 25_000_000


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (1, '{"111": {"title": "a"}}\n{"222": {}}'),
        (2, '{"111": {}}}'),
        (3, '{"111": {}} , {}'),
        (4, '{"111": {}}],[{}'),
        (5, ' {"111": {"title": "a"}, "111": {"title": "b"}, "222": null}\n'),
        (6, None),
        (7, f'{{"333": {{"title": "{LONG}"}}, "444": {{"title": "a"}}, "444": {{"title": "b"}}, "555": null}}'),
        (8, f'{{"333": {{"title": "{LONG}"}}}} {{}}'),
    ]
    return spark.createDataFrame([(i, f"f{i}", c) for i, c in rows], "file_id bigint, file_name string, content string")


def test_only_files_with_exactly_one_object_are_used(spark, files):
    assert sorted(r.file_id for r in rejected_cache_files(spark, files).collect()) == [1, 2, 3, 4, 6, 8]
    entries = {(r.file_id, r.isbn): r.payload for r in cache_file_entries(spark, files).collect()}
    assert entries.pop((7, "333")) == f'{{"title":"{LONG}"}}'
    assert entries == {
        (5, "111"): '{"title":"b"}',
        (5, "222"): None,
        (7, "444"): '{"title":"b"}',
        (7, "555"): None,
    }


def test_values_compare_with_the_last_of_repeated_members(spark, files):
    twice = spark.createDataFrame([("111", '{"title": "a", "title": "b"}')], "isbn string, payload string")
    once = spark.createDataFrame([("111", '{"title": "b"}')], "isbn string, payload string")
    assert stale_cache_entries(twice, once).count() == 0
    assert [r.n_payloads for r in cache_conflicts(spark, files.where("file_id = 5"), twice).collect()] == [1]


def test_an_integer_of_any_size_is_an_integer(spark):
    rows = [("1", '{"number_of_pages": 99999999999999999999}'), ("2", '{"number_of_pages": 1.5}')]
    store = spark.createDataFrame(rows, "isbn string, payload string")
    assert [tuple(r) for r in payload_problems(spark, store).collect()] == [("2", "pages_not_integer")]
