"""Hand-computed answers on tiny catalogs built in the tests.

The book records below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfspark.functions.dates import parse_last_modified, parsed_date, with_date_candidates
from shelfspark.functions.isbn import isbn_form
from shelfspark.functions.text import clean_publisher, strip_space, text_words
from shelfspark.operators import normalize, questions

FIVE = [
    {"title": "Alder", "authors": [{"name": "Ann"}], "publishers": [{"name": "North Press"}],
     "publish_date": "March 1, 1990", "number_of_pages": 100, "identifiers": {"goodreads": ["g1"]},
     "last_modified": {"value": "2020-01-02T03:04:05"}, "description": "A well-known tale"},
    {"title": "Alder", "authors": [{"name": "Ann"}], "publishers": [{"name": "North Press"}],
     "publish_date": "March 9, 1991", "number_of_pages": 200, "last_modified": {"value": "2020-05-06T00:00:00"}},
    {"title": "Birch", "authors": [{"name": "Ann"}, {"name": "Bo"}], "publishers": [{"name": "North"}, {"name": "South, Inc."}],
     "publish_date": "June 2, 1995", "number_of_pages": 301, "last_modified": {"value": "2022-07-08T09:10:11.5"},
     "description": {"type": "/type/text", "value": "storm—tossed"}},
    {"title": "Cedar", "authors": [{"name": "Bo"}], "publishers": [{"name": "Press"}], "publish_date": "2001",
     "excerpts": [{"text": "skip me"}, {"text": "Señorita's day", "first_sentence": True}]},
    {"number_of_pages": 400},
]


@pytest.fixture(scope="module")
def five(spark):
    rows = [(f"isbn{i}", i, json.dumps(p)) for i, p in enumerate(FIVE)]
    # Odd rows: a NULL payload, an empty object and a record with only 0 pages carry no information.
    rows += [("isbn5", 5, None), ("isbn6", 6, "{}"), ("isbn7", 7, '{"number_of_pages": 0}')]
    payloads = spark.createDataFrame(rows, "isbn string, seq bigint, payload string")
    return normalize.editions_from_payloads(spark, payloads).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_empty_records_are_dropped(five):
    assert sorted(r.isbn for r in five.collect()) == [f"isbn{i}" for i in range(5)]


def test_edition_questions(five):
    assert one(questions.distinct_titles(five)) == (3,)
    assert one(questions.top_title_by_isbns(five)) == ("Alder", 2)
    assert one(questions.count_missing_goodreads(five)) == (4,)
    assert one(questions.count_multi_author(five)) == (1,)
    assert sorted(map(tuple, questions.publisher_counts(five).collect())) == [("", 1), ("north", 3), ("south, .", 1)]
    assert one(questions.median_pages(five)) == (250.5,)
    assert one(questions.top_publish_month(five)) == ("March", 2)
    assert one(questions.longest_words(five)) == (11, ["stormtossed"], "Birch")
    assert one(questions.latest_edition(five)) == ("Cedar", dt.date(2001, 1, 1))
    assert one(questions.top_update_year(five)) == (2020, 2)
    assert one(questions.second_edition_of_top_author(five)) == ("Ann", "Alder")
    assert one(questions.top_publisher_author_pair(five)) == ("North Press", "Ann", 2)
    assert one(questions.latest_update_year(five)) == (2022,)


def test_book_questions(five):
    assert one(questions.titles_missing_goodreads(five)) == (2,)
    assert one(questions.titles_multi_author(five)) == (1,)
    assert sorted(map(tuple, questions.publisher_title_counts(five).collect())) == [("", 1), ("north", 2), ("south, .", 1)]
    assert one(questions.median_pages_by_title(five)) == (225.5,)
    assert one(questions.top_publish_month_by_title(five)) == ("March", 1)
    assert one(questions.latest_title(five)) == ("Cedar", dt.date(2001, 1, 1))
    assert one(questions.second_title_of_top_author(five)) == ("Ann", "Birch")
    assert one(questions.top_pair_by_titles(five)) == ("North", "Ann", 1)


def test_first_format_questions(five):
    assert one(questions.latest_edition_first_format(five)) == ("Birch", dt.date(1995, 6, 2))
    assert one(questions.top_publish_month_first_format(five)) == ("March", 2)


@pytest.mark.parametrize(
    "first, dates",
    [
        ("June 1980", ["1980-06-01", "2011-05-05", "2011-01-01"]),
        ("n.d.", [None, "2011-05-05", "2011-01-01"]),
        ("Feb 30, 2001", [None, "2011-05-05", "2011-01-01"]),
        ("March 1, 1990", ["1990-03-01", "2011-05-05", None]),
        ("1990", ["1990-01-01", None, "2011-01-01"]),
        (" ", [None, "2011-05-05", None]),
    ],
)
def test_first_date_gives_the_format_only_if_it_is_a_whole_date(spark, first, dates):
    rows = [(str(i), i, "t", raw) for i, raw in enumerate([first, "May 5, 2011", "2011"])]
    editions = spark.createDataFrame(rows, "isbn string, seq bigint, title string, publish_date_raw string")
    found = questions.first_format_dates(editions).orderBy("seq").collect()
    assert [r.publish_date and str(r.publish_date) for r in found] == dates
    assert all((r.publish_date is None) == (r.publish_precision is None) for r in found)


def test_editions_of_top_author_are_numbered_in_publication_order(five):
    rows = [tuple(r) for r in questions.editions_of_top_author(five).orderBy("position").collect()]
    assert [(p, i) for p, i, _t, _d in rows] == [(1, "isbn0"), (2, "isbn1"), (3, "isbn2")]



def test_top_authors_by_titles_breaks_ties_by_name(five):
    assert [tuple(r) for r in questions.top_authors_by_titles(five).orderBy("rank").collect()] == [(1, "Ann", 2), (2, "Bo", 2)]
    assert [tuple(r) for r in questions.top_authors_by_titles(five, k=1).collect()] == [(1, "Ann", 2)]


def test_publisher_yearly_counts(spark, five):
    assert sorted(map(tuple, questions.publisher_yearly_counts(five).collect())) == [
        ("", 2001, 1), ("north", 1990, 1), ("north", 1991, 1), ("north", 1995, 1), ("south, .", 1995, 1)
    ]
    # Two raw names of one edition that clean to the same name count once; undated editions are left out.
    rows = [
        ("i1", 1, json.dumps({"title": "T", "publishers": [{"name": "North Press"}, {"name": "North"}], "publish_date": "1999"})),
        ("i2", 2, json.dumps({"title": "U", "publishers": [{"name": "North"}]})),
    ]
    editions = normalize.editions_from_payloads(spark, spark.createDataFrame(rows, "isbn string, seq bigint, payload string"))
    assert [tuple(r) for r in questions.publisher_yearly_counts(editions).collect()] == [("north", 1999, 1)]

def test_answers_on_an_empty_catalog(five):
    empty = five.limit(0)
    assert one(questions.top_title_by_isbns(empty)) == (None, 0)
    assert one(questions.top_publish_month(empty)) == (None, 0)
    assert one(questions.latest_edition(empty)) == (None, None)
    assert one(questions.second_edition_of_top_author(empty)) == (None, None)
    assert one(questions.top_publisher_author_pair(empty)) == (None, None, 0)
    assert one(questions.longest_words(empty)) == (0, [], None)
    assert one(questions.median_pages(empty)) == (None,)
    assert questions.publisher_counts(empty).count() == 0


FLATTEN_CASES = [
    (None, (None, [], [], None, None, [], None, "", "")),
    ("{}", (None, [], [], None, None, [], None, "", "")),
    ("[1, 2]", (None, [], [], None, None, [], None, "", "")),
    ('{"title": "T"} trailing', (None, [], [], None, None, [], None, "", "")),
    ('{"authors": [{"name": "Ann"}, {"name": ""}, {}, 3, {"name": 5}, {"name": "Ann"}]}', (None, ["Ann", "Ann"], [], None, None, [], None, "", "")),
    ('{"title": 7, "number_of_pages": "12"}', (None, [], [], None, None, [], None, "", "")),
    ('{"number_of_pages": 12.5}', (None, [], [], None, None, [], None, "", "")),
    ('{"description": {}}', (None, [], [], None, None, [], None, "", "")),
    ('{"description": 7}', (None, [], [], None, None, [], None, "", "")),
    ('{"description": {"value": "wrapped"}}', (None, [], [], None, None, [], None, "wrapped", "")),
    ('{"excerpts": [{"text": "a"}, {"first_sentence": "true", "text": "b"}, {"first_sentence": 1, "text": "c"},'
     ' {"first_sentence": true, "text": ""}, {"first_sentence": true, "text": "d"}]}', (None, [], [], None, None, [], None, "", "d")),
    ('{"excerpts": {"text": "a", "first_sentence": true}}', (None, [], [], None, None, [], None, "", "")),
    ('{"identifiers": {"goodreads": ["1", 2, "3"]}}', (None, [], [], None, None, ["1", "3"], None, "", "")),
    ('{"title": "T", "authors": null, "identifiers": null, "last_modified": "x"}', ("T", [], [], None, None, [], None, "", "")),
    ('{"title": "first", "title": "last"}', ("last", [], [], None, None, [], None, "", "")),
]


@pytest.mark.parametrize("payload,expected", FLATTEN_CASES)
def test_flatten_payload_cases(spark, payload, expected):
    df = spark.createDataFrame([("k", payload)], "isbn string, payload string")
    row = normalize.flatten_payloads(spark, df).collect()[0]
    assert tuple(row)[1:] == expected


PUBLISHERS = [
    ("St. Martin's Press", "st. martin'"),
    ("Oxford University Press, USA", "oxford university , usa"),
    ("Ace Books, Inc.", "ace books, ."),
    ("Vintage Español", "vintage español"),
    ("Berkley Pub. Corp.", "berkley . ."),
    ("G K Hall & Co", "g k hall &"),
    ("ereads.com", "ereads.com"),
    ("Acme Co.uk", "acme uk"),
    ("Inglés Ltd", "inglés"),
    ("Press", ""),
    ("Publishers  Weekly\tLimited", "weekly"),
]


@pytest.mark.parametrize("raw,clean", PUBLISHERS)
def test_clean_publisher(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(clean_publisher(F.col("raw"))).first()[0] == clean


DATES = [
    ("November 2, 2021", dt.date(2021, 11, 2), "day"),
    ("Nov 02, 2021", dt.date(2021, 11, 2), "day"),
    ("  2021-11-02\t", dt.date(2021, 11, 2), "day"),
    ("march 1999", dt.date(1999, 3, 1), "month"),
    ("1999-03", dt.date(1999, 3, 1), "month"),
    ("1999", dt.date(1999, 1, 1), "year"),
    ("c1985", None, None),
    ("19xx", None, None),
    ("Feb 30, 2001", None, None),
    ("[1999?]", None, None),
    ("n.d.", None, None),
    ("", None, None),
    (None, None, None),
    ("0000", None, None),
]


@pytest.mark.parametrize("raw,date,precision", DATES)
def test_parse_publish_date(spark, raw, date, precision):
    df = spark.createDataFrame([(raw,)], "raw string")
    out = with_date_candidates(df, "raw", "c").select(parsed_date("c").alias("p")).first()[0]
    assert (out.date, out.precision) == (date, precision)


def test_parse_last_modified(spark):
    df = spark.createDataFrame(
        [("2020-02-03T10:00:00.123456",), ("2020-02-30T10:00:00",), ("2020-02-03 10:00:00",), ("x",), (None,)], "raw string"
    )
    got = [r[0] for r in df.select(parse_last_modified(F.col("raw"))).collect()]
    assert got == [dt.datetime(2020, 2, 3, 10, 0, 0, 123456), None, None, None, None]


def test_strip_space_keeps_zero_width_characters(spark):
    df = spark.createDataFrame([(" \t 978​\r\n　",)], "s string")
    assert df.select(strip_space(F.col("s"))).first()[0] == "978​"


def test_text_words(spark):
    df = spark.createDataFrame([("Storm—tossed, Martin's well-known café x_1 ²",)], "s string")
    assert df.select(text_words(F.col("s"))).first()[0] == ["stormtossed", "martins", "well", "known", "café", "x_1", "²"]


def test_isbn_forms(spark):
    keys = ["9780306406157", "9780306406158", "0306406152", "080442957X", "080442957x", "0-306-40615-2", "12345"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(isbn_form(F.col("k"))).collect()]
    assert got == ["isbn13", "invalid", "isbn10", "isbn10", "isbn10", "invalid", "invalid"]
