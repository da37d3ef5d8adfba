"""Distributed positions and running totals equal a sequential pass over the sorted rows."""

import random

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.ordering import quantiles, with_position, with_running_total


def sample_rows(n, seed):
    rng = random.Random(seed)
    # Repeated group names and weights of 0 stand in for empty splits and hot files.
    return [(rng.choice(["a", "b", "b", "b", "c/d", ""]), i, rng.choice([0, 1, 5, 1000])) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 7, 500])
def test_running_total_matches_a_sequential_sum(spark, n):
    rows = sample_rows(n, n)
    df = spark.createDataFrame(rows, "g string, k long, w long").repartition(5)
    got = with_running_total(df, [F.col("g"), F.col("k")], "w", "before")
    expected, total = [], 0
    for g, k, w in sorted(rows):
        expected.append((g, k, w, total))
        total += w
    assert sorted(tuple(r) for r in got.select("g", "k", "w", "before").collect()) == expected


@pytest.mark.parametrize("n", [0, 1, 500])
def test_positions_follow_the_order(spark, n):
    rows = sample_rows(n, n + 1)
    df = spark.createDataFrame(rows, "g string, k long, w long").repartition(5)
    got = with_position(df, [F.col("g"), F.col("k")], "pos")
    expected = [(g, k, i + 1) for i, (g, k, _) in enumerate(sorted(rows))]
    assert sorted(tuple(r) for r in got.select("g", "k", "pos").collect()) == expected


def test_quantiles_of_distinct_values_are_exact(spark):
    rows = spark.range(5001).selectExpr("if(id < 4000, 'a', if(id < 5000, 'b', 'c')) AS k", "if(id = 7, NULL, sqrt(id * 7919 % 5003)) AS v")
    expected = rows.groupBy("k").agg(F.count("v"), F.percentile("v", 0.5)).collect()
    found = quantiles(rows, "k", "v").collect()
    assert sorted((r.k, r.n, r.median) for r in found) == sorted(map(tuple, expected))
    values = sorted(r.v for r in rows.where("k = 'a' AND v IS NOT NULL").collect())
    assert {r.k: r.p90 for r in found}["a"] == values[-(-9 * len(values) // 10) - 1]
    assert quantiles(rows.limit(0), "k", "v").count() == 0
