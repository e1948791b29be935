"""Tests that shards are balanced Hilbert curve ranges that support pruning on every dimension."""

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_and_check_rows,
    documents,
    edge_case_texts,
    count_by_columns,
)
from twinclock.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    grid_df = spark.createDataFrame(list(product(range(2**bits), repeat=dimensions)))
    path = sorted(
        grid_df.select(
            hilbert_index([F.col(c) for c in grid_df.columns], bits), "*"
        ).collect()
    )
    assert [cell[0] for cell in path] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(path)
    )


@pytest.mark.parametrize("count", [0, 3, 1003])
def test_shards_are_balanced_contiguous_curve_ranges(spark, count):
    rng = random.Random(count)
    hot_key_rows = [(n, "same", "en", "hot") for n in range(400)]
    mixed_rows = [
        (n, "x" * (n % 99), rng.choice("éab"), f"s{n % 7}") for n in range(400, 999)
    ]
    rows = (edge_case_texts() + hot_key_rows + mixed_rows)[:count]
    actual = collect_and_check_rows(
        assign_shards(documents(spark, rows), DIMENSIONS, shards=8)
    )
    assert count_by_columns(actual, "doc_id", "text") == Counter(
        row[:2] for row in rows
    )
    sizes = [sum(row["shard"] == shard for row in actual) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1
    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [row["slot"] for row in actual] == [
        slot for size in sizes for slot in range(size)
    ]
    assert all(a["curve_index"] <= b["curve_index"] for a, b in pairwise(actual))


def test_shard_assignments_are_independent_of_partitioning(spark):
    def collect_assignments(session, num_partitions: int) -> list:
        docs_df = documents(
            session, [(n, "x" * (n % 5), "en", f"s{n % 3}") for n in range(300)]
        )
        sharded_df = assign_shards(
            docs_df.repartition(num_partitions), DIMENSIONS, shards=7
        )
        return sorted(sharded_df.select("doc_id", "shard", "slot").collect())

    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_assignments(spark, 1) == collect_assignments(no_coalesce_spark, 5)


def test_range_filter_on_any_skewed_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(4096).select(
        F.col("id").alias("doc_id"),
        F.pow(1.5, F.col("id") % 64).alias("x"),
        F.format_string("%02d", F.floor(F.col("id") / 64)).alias("y"),
    )
    sharded_df = assign_shards(docs_df, ["x", "y"], shards=16)
    bounds_df = compute_shard_bounds(sharded_df, ["x", "y"])
    assert bounds_df.where("x.min <= 100 AND 100 <= x.max").count() == 4
    assert bounds_df.where("y.min <= '40' AND '40' <= y.max").count() == 4
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=100)
    file_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.rglob("shard=*/*.parquet")
    ]
    assert sum(map(len, file_slots)) == 4096
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 100
        for slots in file_slots
    )
