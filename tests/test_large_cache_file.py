"""One keyed JSON file in many parts, against Python's JSON reader.  All entries are made up for the tests."""

import json
import random

import pytest

from shelfspark.sources.large_cache_file import import_large_cache_file


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def entries():
    draw = random.Random(4)
    texts = ['quote " here', "back\\slash\\", "{[,]}", 'a,"b": {', "é, 😀", "", "line\nbreak,", "\\", '\\"']
    for i in range(120):
        value = {draw.choice(texts): [draw.choice(texts), {"n": [i, None]}], "title": draw.choice(texts)}
        yield f"{draw.choice(texts)}{i % 90}", value if i % 7 else None


@pytest.mark.parametrize("indent, escaped", [(None, True), (2, False)])
def test_members_are_those_of_the_whole_file(spark, tmp_path, small_parts, indent, escaped):
    rows = list(entries())
    body = ",".join(json.dumps({k: v}, indent=indent, ensure_ascii=escaped).strip()[1:-1] for k, v in rows)
    (tmp_path / "cache.json").write_text("\n {" + body + "} \n", encoding="utf-8")
    found = {r.isbn: r.payload and json.loads(r.payload) for r in import_large_cache_file(spark, str(tmp_path / "cache.json")).collect()}
    assert found == dict(rows)


@pytest.mark.parametrize(
    "text, count",
    [
        ("{}", 0), (' { "a" : {} } ', 1), ('{"a": 1, "b": 2}', 2), ("", None), ("{", None), ('{"a": {}', None), ('{"a": {}}}', None), ('{"a": 1,}', None),
        ('{"a": 1} {"b": 2}', None), ('{"a": 1}, {"b": 2}', None), ('[{"a": 1}]', None), ('{"a": 1, "b": "cut', None), ('"a": 1, "b": 2', None), ('{,}', None), ('{"a": 1},', None),
    ],
)
def test_anything_but_one_object_is_rejected(spark, tmp_path, text, count):
    (tmp_path / "cache.json").write_text(text)
    found = import_large_cache_file(spark, str(tmp_path / "cache.json"))
    assert (found if found is None else found.count()) == count
