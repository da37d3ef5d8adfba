"""Physical plans stay JVM-side and never pair rows without a join key."""

import inspect

import pytest

from shelfspark.plans import catalog, queries as Q
from shelfspark.plans.catalog import Catalog

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(Q, inspect.isfunction)
    if fn.__module__ == Q.__name__ and not name.startswith("_")
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_or_cross_join(spark, data_dir, job):
    df = getattr(Q, job)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{job}: {found}"


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = Q.lookup_attempts_per_key(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<response_id:bigint,isbn:string,fetched_at:timestamp,ok:boolean>" in plan
    edition_plan = Q.titles_multi_author(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(title)]" in edition_plan


def test_payloads_are_shuffled_once_to_meet_their_details(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # large tables are never broadcast
    try:
        editions = Catalog(spark, f"{data_dir}/sf0.001").editions_plan()
        plan = editions._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    after, found, _ = plan.partition("SortMergeJoin [_join#")
    assert found and "Exchange" not in after and "hashpartitioning(record_key" not in plan


def test_many_lookups_are_read_before_they_are_shuffled(spark, data_dir, monkeypatch):
    few = Catalog(spark, f"{data_dir}/sf0.001").editions_plan().collect()
    monkeypatch.setattr(catalog, "FEW_KEYS", 0, raising=False)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # large tables are never broadcast
    try:
        editions = Catalog(spark, f"{data_dir}/sf0.001").editions_plan()
        plan = editions._jdf.queryExecution().executedPlan().toString()
        many = editions.collect()
    finally:
        spark.conf.set(limit, before)
    moved = [part for part in plan.split("Exchange hashpartitioning(isbn") if "isbn:string,fetched_at:timestamp,ok:boolean,body:string" in part]
    assert moved and all("parseJson" in part for part in moved)
    assert many and sorted(map(str, many)) == sorted(map(str, few))


def test_author_profile_reads_editions_once_for_counts_and_dates(spark, data_dir):
    plan = Q.author_profile(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # the other time is for publishers
