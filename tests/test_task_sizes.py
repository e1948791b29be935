"""Task count scales with input, task size stays bounded, and session config is restored."""

import shutil

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows, run_sql
from tests.feeds import binance_tick, make_df, tick, write_feeds
from twinclock.cli import discover_jobs
from twinclock.definitions import get_definition_sql
from twinclock.operators.ordered import MAX_GROUP_ROWS
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.plans.timing import crowded_hours
from twinclock.session import MAX_TASK_BYTES_KEY, bounded_tasks
from twinclock.settings import DEFAULT_SETTINGS

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_BYTES = 4 << 10

JOBS = [
    "binance_episodes",
    "merge_late_ticks",
    "reconcile_stored_tables",
    "full_analysis_run",
    "window_stream_metrics",
    "match_extraction",
    "refresh_matches_late",
    "refresh_episodes_late",
    "episodes",
    "match_reception",
    "bucket_pair_tables",
    "clock_comparison",
]


@pytest.fixture
def narrow(spark):
    """Return a session that defaults to a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    session.conf.set(MAX_TASK_BYTES_KEY, TASK_BYTES)
    return session


@pytest.fixture
def partitions_per_write(narrow, monkeypatch) -> list[int]:
    partition_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options) -> None:
        partition_counts.append(int(narrow.conf.get(INITIAL_PARTITIONS_KEY, "1")))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return partition_counts


@pytest.mark.parametrize("name", JOBS)
def test_job_scales_shuffle_partitions_with_input_size(
    narrow, awkward, partitions_per_write, name
):
    discover_jobs()[name](narrow, awkward)
    assert min(partitions_per_write) > 1
    assert narrow.conf.get(INITIAL_PARTITIONS_KEY, None) is None


def test_table_write_is_split_across_tasks_and_preserves_rows(narrow, awkward):
    episodes_df = discover_jobs()["binance_episodes"](narrow, awkward)
    assert len(episodes_df.inputFiles()) > 1
    assert_same_rows(
        episodes_df, run_sql(awkward, get_definition_sql("binance_episodes"))
    )


def test_bounded_tasks_respects_session_config_and_restores_it_on_outermost_exit(
    narrow,
):
    narrow.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    with pytest.raises(OSError), bounded_tasks(narrow, 5 * TASK_BYTES):
        with bounded_tasks(narrow):
            assert narrow.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
        assert narrow.conf.get(INITIAL_PARTITIONS_KEY) == "5"
        raise OSError
    assert (
        narrow.conf.get(INITIAL_PARTITIONS_KEY, None),
        narrow.conf.get(MAX_PARTITION_BYTES_KEY),
    ) == (None, "1g")


def test_high_volume_hour_is_flagged_for_splitting_below_max_group_rows(narrow):
    narrow.conf.set(MAX_GROUP_ROWS, 40)
    ticks = [tick(n, n, n) for n in range(11)]
    assert crowded_hours(make_df(narrow, ticks)) and not crowded_hours(
        make_df(narrow, ticks[:10])
    )


def test_catalog_copy_of_feed_is_split_across_tasks(narrow, awkward, tmp_path):
    discover_jobs()["catalog_stored_tables"](narrow, awkward, out_dir=str(tmp_path))
    assert len(list(tmp_path.glob("binance_ticks/hour=2026030314/*.parquet"))) > 1


def test_backfill_is_split_across_tasks(narrow, awkward):
    matches_df = discover_jobs()["backfill_matches"](
        narrow, awkward, DEFAULT_SETTINGS.matching
    )
    assert len(matches_df.inputFiles()) > 1
    assert_same_rows(
        matches_df, run_sql(awkward, get_definition_sql("match_extraction"))
    )


def test_summaries_after_repair_scale_shuffle_partitions_with_input_size(
    narrow, awkward, built, tmp_path, partitions_per_write
):
    out_dir = str(shutil.copytree(built, tmp_path / "out"))
    Analysis(narrow, awkward, out_dir).store(catalog.RELATIVE_TIMING)
    partitions_per_write.clear()
    discover_jobs()["absorb_new_files"](narrow, awkward, out_dir=out_dir)
    assert min(partitions_per_write) > 1


def test_highly_compressed_feeds_scale_partitions_with_row_count(
    narrow, tmp_path, partitions_per_write
):
    narrow.conf.set(MAX_TASK_BYTES_KEY, 64 << 10)
    ticks = [binance_tick(n // 100, n % 100, n % 100) for n in range(20_000)]
    data_dir = write_feeds(tmp_path, binance_ticks=ticks, kucoin_ticks=[tick(1, 0, 0)])
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 64 << 10
    assert discover_jobs()["match_reception"](narrow, data_dir).count() == len(ticks)
    assert min(partitions_per_write) >= 9
