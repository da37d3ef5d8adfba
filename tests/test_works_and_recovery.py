"""Works, series, equivalent ISBNs, recovered lookups and exported files on small tables made up for the tests."""

import json

from shelfspark.operators.recovery import recover_failed_lookups, resolve_equivalent_isbns
from shelfspark.operators.works import series_gaps, split_titles_by_author
from shelfspark.sources import cache_export
from shelfspark.sources.cache_files import cache_file_entries, rejected_cache_files

EDITIONS = "isbn string, title string, authors array<string>"


def test_a_chain_of_shared_authors_is_one_work(spark):
    chain = [(f"c{i:02}", "Tide", [f"a{i}", f"a{i + 1}", f"a{i}"]) for i in range(50)]
    hot = [(f"h{i:04}", "Notes" if i % 2 else "Songs", ["Ann"]) for i in range(3000)]
    others = [("x1", "Tide", ["Bo"]), ("x2", "", ["Bo"]), ("x3", None, ["Bo"]), ("x4", "Tide", []), ("x5", "tide", ["a1"])]
    rows = {r.isbn: tuple(r)[2:] for r in split_titles_by_author(spark.createDataFrame(chain + hot + others, EDITIONS)).collect()}
    assert {rows[i] for i, *_ in chain} == {("c00", 50, 2)}
    assert rows["h0000"] == rows["h2998"] == ("h0000", 1500, 1) and rows["h2999"] == ("h0001", 1500, 1)
    assert [rows.get(f"x{i}") for i in range(1, 6)] == [("x1", 1, 2), ("x2", 1, 1), None, None, ("x5", 1, 1)]


def test_series_and_their_missing_volumes(spark):
    titles = [
        "The Tide (Ember Cycle, #3)", "Ash  (ember  cycle , #1)", "Ash (Ember Cycle, #3)", "Pair (Two, #1)", "Pair (Two, #002)",
        "Nothing (Zero, #0)", "Long (Four, #1000)", "Inner (a (b), #2)", "( , #4)", "Middle (In, #2) more", "Sum (a, #1, #2)", None, "",
    ]
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "isbn string, title string")
    assert sorted(tuple(r) for r in series_gaps(table).collect()) == [
        ("a, #1", [2], [1], 1), ("ember cycle", [1, 3], [2], 3), ("two", [1, 2], [], 2),
    ]


def test_other_spellings_of_an_isbn_give_its_payload(spark):
    known = [("9780306406157", "{}"), ("0-306-40615-2", '{"a":1}'), ("080442957X", '{"x":1}'), ("bad", '{"b":1}'), ("9783161484100", None)]
    keys = ["0306406152", "978-0-306-40615-7", "9780306406157", "0​80442957x", "bad", "worse", "316148410X"]
    out = resolve_equivalent_isbns(
        spark.createDataFrame([(k,) for k in keys], "isbn string"), spark.createDataFrame(known, "isbn string, payload string")
    )
    assert {r.isbn: tuple(r)[1:] for r in out.collect()} == {
        "0306406152": ("9780306406157", "0-306-40615-2", '{"a":1}'),
        "978-0-306-40615-7": ("9780306406157", "0-306-40615-2", '{"a":1}'),
        "9780306406157": ("9780306406157", "9780306406157", "{}"),
        "0​80442957x": ("9780804429573", "080442957X", '{"x":1}'),
        "bad": (None, "bad", '{"b":1}'),
        "worse": (None, None, None),
        "316148410X": ("9783161484100", None, None),
    }


RESPONSES = "response_id bigint, {} string, fetched_at timestamp_ntz, http_status int, ok boolean, body string"


def test_the_latest_lookup_with_a_book_is_recovered(spark):
    day = lambda d: __import__("datetime").datetime(2024, 1, d)
    book = lambda isbn, **members: json.dumps({f"ISBN:{isbn}": members})
    lookups = [
        (1, "k", day(1), 200, True, book("k", title="old", key="/b/1")), (2, "k", day(2), 200, True, book("k", title="new", key="/b/1")),
        (2, "k", day(2), 200, True, book("k", title="new", key="/b/1")), (3, "k", day(3), 500, False, None), (4, "k", day(4), 200, True, "{}"),
        (5, "m", day(1), 200, True, book("m", title="plain", key=7)), (6, "n", day(1), 404, False, book("n", title="failed")),
        (7, "held", day(1), 200, True, book("held", title="not a miss")), (8, "o", day(1), 200, True, book("o", key="/b/none")),
    ]
    details = [
        (1, "/b/1", day(1), 200, True, '{"description": "d", "revision": 1}'), (2, "/b/1", day(2), 200, True, "{}"), (3, "/b/1", day(3), 500, False, None),
        (4, "7", day(1), 200, True, '{"description": "of a number"}'),
    ]
    misses = spark.createDataFrame([(k,) for k in ("k", "m", "n", "o", "never")], "isbn string")
    tables = [spark.createDataFrame(r, RESPONSES.format(k)) for r, k in ((lookups, "isbn"), (details, "record_key"))]
    found = {r.isbn: (r.response_id, json.loads(r.payload)) for r in recover_failed_lookups(spark, misses, *tables).collect()}
    assert found == {
        "k": (2, {"title": "new", "key": "/b/1", "last_modified": {}, "description": "d"}),
        "m": (5, {"title": "plain", "key": 7}),
        "o": (8, {"key": "/b/none"}),
    }


def test_exported_files_hold_every_valid_entry(spark, tmp_path):
    odd = ['a"b', "back\\slash", "[x]", "new\nline", "é​😀", ""]
    store = [(k, '{"title": "é\\n\\"q\\""}') for k in odd] + [(f"n{i}", None) for i in range(200)]
    bad = [("bad1", "[1]"), ("bad2", '{"a": 1} {}'), ("bad3", "text")]
    table = lambda rows: spark.createDataFrame(rows, "isbn string, payload string")
    path = str(tmp_path / "export")
    for rows in (store + bad, store[:3], []):
        cache_export.export_cache_files(table(rows), path, file_bytes=500)
        files = cache_export.exported_files(spark, path)
        held = {r.isbn: r.payload and json.loads(r.payload) for r in cache_file_entries(spark, files).collect()}
        assert held == {k: p and json.loads(p) for k, p in rows if (k, p) not in bad}
        assert rejected_cache_files(spark, files).count() == 0
        assert all(json.loads(f.content) for f in files.collect())
    assert sorted(r.isbn for r in cache_export.rejected_entries(table(store + bad)).collect()) == ["bad1", "bad2", "bad3"]
