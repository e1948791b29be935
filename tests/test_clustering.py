"""Tests that writes and compaction cluster files by key range, and bucketing avoids a shuffle."""

import random
import shutil
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_records,
    assert_same_stores,
    to_records,
)
from tests.feeds import START, make_df, hour_partition_dir, tick
from twinclock.columns import STREAM_KEY
from twinclock.maintenance import compaction, jobs
from twinclock.maintenance.loading import TICK_STORE
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.settings import DEFAULT_SETTINGS, HOUR, Period
from twinclock.sources.sinks import range_partition


def read_keys_by_hour(path: str, columns=STREAM_KEY) -> dict[str, list[list[tuple]]]:
    """Read each non-empty file's keys without Spark, ordering each hour's files by key, nulls first."""
    keys_by_hour = defaultdict(list)
    for file in Path(path).glob("*/*.parquet"):
        if rows := pq.ParquetFile(file).read().select(columns).to_pylist():
            keys = [
                tuple((value is not None, value) for value in row.values())
                for row in rows
            ]
            keys_by_hour[file.parent.name].append(keys)
    for file_keys in keys_by_hour.values():
        file_keys.sort(key=lambda keys: (keys[0], keys[-1], len(keys)))
    return keys_by_hour


def assert_files_ordered(file_keys: list[list[tuple]]) -> None:
    assert all(keys == sorted(keys) for keys in file_keys)
    assert all(previous[-1] <= current[0] for previous, current in pairwise(file_keys))


def assert_well_clustered(path: str, target_rows: int, columns=STREAM_KEY) -> None:
    for file_keys in read_keys_by_hour(path, columns).values():
        assert_files_ordered(file_keys)
        assert max(map(len, file_keys)) <= 2 * target_rows
        assert len(file_keys) <= 2 * -(-sum(map(len, file_keys)) // target_rows)


def make_skewed_ticks(seed: int, num_hours: int = 1) -> list[dict]:
    """Build each hour's ticks: half duplicates of one tick, half with random symbols including null."""
    rng = random.Random(seed)
    symbols = [None, "", "é", "\U0001f600", *map(str, range(60))]
    offsets = [hour * HOUR for hour in range(num_hours)] * 300
    mixed_ticks = [
        tick(n, offset, n, symbol=rng.choice(symbols))
        for n, offset in enumerate(offsets)
    ]
    return mixed_ticks + [tick(1, offset, None, symbol="3") for offset in offsets]


def test_single_write_orders_key_ranges_and_splits_hot_symbol(spark, tmp_path):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = TICK_STORE.at(no_coalesce_spark, str(tmp_path))
    table.append(make_df(no_coalesce_spark, make_skewed_ticks(1)).repartition(16))
    (file_keys,) = read_keys_by_hour(table.path).values()
    assert_files_ordered(file_keys)
    assert len(file_keys) == 8 and max(map(len, file_keys)) < 120


def test_compaction_reclusters_partitions_once_and_resumes_after_crash(
    spark, tmp_path, monkeypatch, crash_before_commit
):
    monkeypatch.setattr(compaction, "HOURS_PER_STEP", 2)
    table = TICK_STORE.at(spark, str(tmp_path))
    batches = [make_skewed_ticks(n, 3) for n in range(3)]
    for rows in [*batches, [tick(1, 3 * HOUR, 1)]]:
        table.append(make_df(spark, rows), {"kept": True})
    hours = [Period(START + n * HOUR, START + (n + 1) * HOUR) for n in range(4)]
    clustered_files = table.files(hours[3:])

    def count_candidate_files(symbol: str) -> int:
        files = ds.dataset(f"{table.path}/{hour_partition_dir(START)}").get_fragments()
        return sum(
            bool(file.split_by_row_group(ds.field("symbol") == symbol))
            for file in files
        )

    assert count_candidate_files("45") == 3
    with crash_before_commit(2):
        compaction.compact(table, 200)
    assert compaction.compact(table, 200) == [hours[2]]
    assert (
        compaction.compact(table, 200) == []
        and table.files(hours[3:]) == clustered_files
    )
    assert_well_clustered(table.path, 200)
    assert (
        count_candidate_files("45") <= 2
        and len(table.files(hours[:1])) == 9
        and table.mark("kept")
    )
    assert_same_records(to_records(table.read_around(hours[:3])), sum(batches, []))


@pytest.mark.parametrize("rows_per_file, target", [(600, 100), (20, 300)])
def test_compacts_sorted_files_when_oversized_or_too_numerous(
    spark, tmp_path, rows_per_file, target
):
    row_limited_spark = spark.newSession()
    row_limited_spark.conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
    TICK_STORE.at(row_limited_spark, str(tmp_path)).append(
        make_df(row_limited_spark, make_skewed_ticks(1))
    )
    table = TICK_STORE.at(spark, str(tmp_path))
    assert compaction.compact(table, target) == [DEFAULT_SETTINGS.session]
    assert_well_clustered(table.path, target)
    assert compaction.compact(table, target, ["sequence"]) == [DEFAULT_SETTINGS.session]
    assert_well_clustered(table.path, target, ["sequence"])


def test_compacts_partition_with_too_many_files_without_comparing_keys(
    spark, tmp_path, monkeypatch
):
    table = TICK_STORE.at(spark, str(tmp_path))
    batches = [make_skewed_ticks(n) for n in range(3)]
    for rows in batches:
        table.append(make_df(spark, rows))
    monkeypatch.setattr(
        compaction, "untidy_hours", lambda *_: pytest.fail("keys were compared")
    )
    assert compaction.compact(table, 1800) == [DEFAULT_SETTINGS.session]
    assert_well_clustered(table.path, 1800)
    assert [file.suffix for file in Path(table.path).glob("*/[!.]*")] == [".parquet"]
    assert_same_records(to_records(table.read()), sum(batches, []))


@pytest.mark.parametrize("ranges", [2, 7, 16])
def test_range_partition_balances_and_orders_keys_and_evaluates_payload_once(
    spark, ranges
):
    num_rows = 20_000
    udf_calls = spark.sparkContext.accumulator(0)
    payload_udf = F.udf(lambda value: udf_calls.add(1) or value, "long")
    # A third of the keys are null, and half of the rest share a single value.
    key = F.when(F.col("id") % 3 > 0, F.greatest(F.col("id") % 100, F.lit(50)))
    df = spark.range(num_rows, numPartitions=2).withColumns(
        {"key": key, "payload": payload_udf("id")}
    )
    partitioned_df = range_partition(df, ["key"], ranges, F.xxhash64("id"), num_rows)
    actual = partitioned_df.withColumn("task", F.spark_partition_id()).collect()
    assert udf_calls.value == num_rows and sorted(
        row.payload for row in actual
    ) == list(range(num_rows))
    keys_by_partition = [
        sorted(row.key or 0 for row in actual if row.task == i) for i in range(ranges)
    ]
    assert_files_ordered(keys_by_partition)
    assert all(0.7 < len(keys) * ranges / num_rows < 1.3 for keys in keys_by_partition)


def test_compaction_reports_actual_files_and_keeps_store_up_to_date(
    spark, awkward, built, tmp_path
):
    out_dir = str(shutil.copytree(built, tmp_path / "out"))
    report = to_records(
        jobs.compact_derived_tables(spark, awkward, file_rows=100, out_dir=out_dir)
    )
    expected = []
    for table in catalog.FULL_ANALYSIS:
        assert_well_clustered(f"{out_dir}/{table.name}", 100, table.layout.cluster_by)
        (file_keys,) = read_keys_by_hour(
            f"{out_dir}/{table.name}", table.layout.cluster_by
        ).values()
        for file_number, keys in enumerate(file_keys, 1):
            bounds = [
                [str(value) if not_null else None for not_null, value in keys[i]]
                for i in (0, -1)
            ]
            expected.append([table.name, START, file_number, len(keys), *bounds])
    assert sorted(list(row.values()) for row in report) == sorted(expected)
    assert_same_stores(out_dir, built)
    assert all(map(Analysis(spark, awkward, out_dir).is_stored, catalog.FULL_ANALYSIS))
