"""Streams over tables that arrive in many files, in any order and with restarts, end as the batch jobs do."""

import pytest
from pyspark.sql import functions as F

from shelfspark.plans.catalog import Catalog
from shelfspark.sources.cache_files import import_cache_files
from shelfspark.sources.tables import CACHE_FILES, DETAIL_RESPONSES, ISBN_LINES, LOOKUP_RESPONSES, read_table
from shelfspark.streaming import jobs, keyed_table
from shelfspark.streaming.keyed_table import KeyedTable
from tests.compare import rows_of, same_rows


@pytest.fixture
def early_merges(monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES", 2)


@pytest.fixture
def arriving(spark, data_dir, tmp_path):
    """Deals a table's rows over five files in random order; three arrive at first and all on the second call."""

    def deal(name, seed, whole):
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        parts = table.withColumn("_part", F.floor(F.rand(seed) * 5).cast("int")).orderBy("_part", F.rand(seed))
        target = f"{tmp_path}/{name}.parquet"
        for part in range(3, 5) if whole else range(3):
            parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(target)
        return jobs.stream_table(spark, str(tmp_path), name, max_files_per_trigger=1)

    return deal


def test_a_keyed_table_holds_the_last_row_of_each_key(spark, tmp_path, early_merges):
    table = KeyedTable(spark, str(tmp_path / "t"), "k string, v int", ("k",))
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    held = lambda df: {r.k: r.v for r in df.collect()}
    assert held(table.now()) == {}
    model, states = {}, []
    for batch in range(7):
        for _ in range(2):  # as a restart after a stop repeats the last batch
            assert held(table.before(batch)) == model
            table.apply(batch, rows((f"k{batch % 3}", batch)), removed=rows((f"k{batch % 3}", None), (f"k{(batch + 1) % 3}", None)).select("k"))
        model = {k: v for k, v in model.items() if k != f"k{(batch + 1) % 3}"} | {f"k{batch % 3}": batch}
        states.append(held(table.now()) == model)
    assert all(states) and len(list((tmp_path / "t").iterdir())) == 3


def test_edition_stream_ends_as_the_edition_table(spark, data_dir, tmp_path, arriving, early_merges):
    catalog = Catalog(spark, f"{data_dir}/sf0.001")
    for whole in (False, True):
        streams = [arriving(name, seed, whole) for seed, name in enumerate([ISBN_LINES, LOOKUP_RESPONSES, DETAIL_RESPONSES])]
        out = jobs.stream_editions(spark, *streams, catalog.stored(), f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        complete = same_rows(rows_of(out), rows_of(catalog.editions()))
    assert not complete, complete


def test_store_stream_ends_as_the_updated_store(spark, data_dir, tmp_path, arriving, early_merges):
    catalog = Catalog(spark, f"{data_dir}/sf0.001")
    for whole in (False, True):
        streams = [arriving(name, seed, whole) for seed, name in enumerate([LOOKUP_RESPONSES, DETAIL_RESPONSES])]
        out = jobs.stream_store_updates(
            spark, *streams, catalog.keys(), catalog.stored(), f"{tmp_path}/state", f"{tmp_path}/checkpoint"
        )
    diff = same_rows(rows_of(out), rows_of(catalog.stored().union(catalog.resolved(catalog.uncached()))))
    assert not diff, diff


def test_import_stream_keeps_the_greatest_file(spark, data_dir, tmp_path, arriving, early_merges):
    nothing = spark.createDataFrame([], "isbn string, payload string")
    for whole in (False, True):
        files = arriving(CACHE_FILES, 1, whole)
        out = jobs.stream_cache_imports(spark, files, nothing, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
    expected = import_cache_files(spark, read_table(spark, f"{data_dir}/sf0.001", CACHE_FILES)).select("isbn", "payload")
    diff = same_rows(rows_of(out), rows_of(expected))
    assert not diff, diff
