"""Tests that heavy hitter detection is exact and uses far fewer count buckets than distinct values."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinclock.operators.heavy_hitters import find_heavy_hitters, assign_count_bucket


@pytest.mark.parametrize(
    "limit, expected_rows", [(1, 5000), (40, 0), (40, 5000), (300, 10**12)]
)
def test_heavy_hitters_match_exact_counts(spark, overlapped, limit, expected_rows):
    rng = random.Random(1)
    rows = [(rng.randrange(-2000, 2000), rng.choice("ab")) for _ in range(4000)]
    rows += [(2**62, "a")] * 40 + [(2**62, "b")] * 41 + [(2**62 + 1, "b")] * 301
    counters_df = spark.createDataFrame(rows, "number long, symbol string")

    def collect_heavy_hitters(limit: int, expected_rows: int) -> list:
        heavy_hitters = find_heavy_hitters(
            counters_df, "number", ["symbol"], limit, expected_rows
        )
        return heavy_hitters.groups.collect()

    assert sorted(overlapped(collect_heavy_hitters)) == sorted(
        key for key, n in Counter(rows).items() if n > limit
    )


@pytest.mark.parametrize("step", [1, 10**6])
def test_unique_values_use_few_buckets_and_have_no_heavy_hitters(spark, step):
    df = (
        spark.range(300_000)
        .select(F.col("id") * step, F.lit("a"))
        .toDF("number", "key")
    )
    assert (
        df.select(assign_count_bucket("number", ["key"], 1414, 300_000))
        .distinct()
        .count()
        < 2000
    )
    assert not find_heavy_hitters(df, "number", ["key"], 1414, 300_000)
