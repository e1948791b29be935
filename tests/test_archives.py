"""Tests for archive pruning: a job reads and depends on only the files in its period."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_stores, to_records
from tests.feeds import (
    START,
    append_hourly_ticks,
    to_arrow_table,
    generate_edge_case_tables,
    binance_tick,
    hour_partition_dir,
    tick,
    unreadable,
    write_archive,
)
from twinclock.columns import FEEDS, RECEPTION, TIME
from twinclock.maintenance.jobs import analyse_archive_range, backfill_matches
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.plans.jobs import kucoin_timing, unique_pairs
from twinclock.settings import (
    ALL_TIME,
    DAY,
    DEFAULT_SETTINGS,
    HOUR,
    MINUTE,
    SECOND,
    Period,
)
from twinclock.sources import manifest
from twinclock.sources.feeds import TRUST_FOLDER_NAMES_KEY, Feeds
from twinclock.sources.files import Folder
from twinclock.sources.footers import collect_file_stats
from twinclock.sources.partitions import infer_partition_period
from twinclock.sources.schemas import TICK_SCHEMA


@pytest.fixture
def listed_hours(monkeypatch) -> set[str]:
    """Record which hourly feed partitions are listed during the test."""
    partitions = set()
    original_listing = Folder._listing

    def record_listing(folder: Folder, name: str):
        if ".parquet/" in name:
            partitions.add(Path(name).name)
        return original_listing(folder, name)

    monkeypatch.setattr(Folder, "_listing", record_listing)
    return partitions


@pytest.mark.parametrize(
    "path, start, end",
    [
        (
            "ticks/hour=2026030314/part-0.parquet",
            "2026-03-03 14:00",
            "2026-03-03 15:00",
        ),
        ("hour=2026-03-03 14%3A00%3A00", "2026-03-03 14:00", "2026-03-03 15:00"),
        ("hour=2026-03-03T14/minute=5", "2026-03-03 14:05", "2026-03-03 14:06"),
        ("exchange=x/dt=2026-03-03/hour=0", "2026-03-03 00:00", "2026-03-03 01:00"),
        ("year=2026/month=3/day=3/hour=14", "2026-03-03 14:00", "2026-03-03 15:00"),
        ("year=2028/month=02", "2028-02-01", "2028-03-01"),
        ("year=2028/hour=3", "2028-01-01", "2029-01-01"),
        ("date=20260303/hour=__HIVE_DEFAULT_PARTITION__", "2026-03-03", "2026-03-04"),
    ],
)
def test_infers_period_from_partition_path(path, start, end):
    assert infer_partition_period(path) == Period.between(start, end)


@pytest.mark.parametrize(
    "path",
    [
        "",
        "batch=7",
        "hour=14",
        "hour=2026023014",
        "hour=1701010800",
        "load_hour=2026030314",
    ],
)
def test_unrecognised_partition_path_returns_unbounded_period(path):
    assert infer_partition_period(path) == ALL_TIME


def test_footers_and_scans_return_same_file_stats(spark, tmp_path):
    ticks = to_arrow_table(
        [tick(n, n * SECOND, None, **{RECEPTION: -n}) for n in (5, 2, 9, 3)]
    )
    options_by_file = {
        "groups": {"row_group_size": 1},
        "milli 100%": {"coerce_timestamps": "ms"},
        "legacy": {"use_deprecated_int96_timestamps": True},
        "no statistics%20é": {"write_statistics": False},
    }
    for name, options in options_by_file.items():
        pq.write_table(ticks, tmp_path / name, **options)
    pq.write_table(to_arrow_table([]), tmp_path / "without rows")
    file_stats = collect_file_stats(
        spark, list(Folder(spark, str(tmp_path)).files("")), TICK_SCHEMA
    )
    expected = (4, Period(START + 2 * SECOND, START + 9 * SECOND + 1), Period(-9, -1))
    assert list(file_stats.values()) == [expected] * 4 + [(0, None, None)]


def test_backfill_lists_only_target_and_warm_up_partitions(
    spark, tmp_path, listed_hours
):
    archive = write_archive(
        tmp_path,
        binance_ticks=[binance_tick(n, n * HOUR, n * HOUR) for n in range(6)],
        kucoin_ticks=[tick(n, n * HOUR - 1, n * HOUR - 1) for n in range(6)],
    )
    settings = replace(DEFAULT_SETTINGS, matching=Period(START, START + 6 * HOUR))
    period = Period(START + 3 * HOUR, START + 4 * HOUR)
    (row,) = to_records(backfill_matches(spark, archive, period, settings=settings))
    assert (row["binanceSequence"], row["kucoinSequence"]) == (3, 3)
    assert listed_hours == {hour_partition_dir(START + n * HOUR) for n in (2, 3)}


def test_unpartitioned_feed_is_pruned_by_manifest(spark, tmp_path):
    feed_dir = tmp_path / "kucoin_ticks.parquet"
    out_dir = str(tmp_path / "out")
    feed_dir.mkdir()

    def add_file_and_create_analysis(name: str, *offsets: int) -> Analysis:
        pq.write_table(
            to_arrow_table([tick(1, offset, offset) for offset in offsets]),
            feed_dir / name,
        )
        return Analysis(spark, str(tmp_path), out_dir)

    add_file_and_create_analysis("before", -HOUR, -1)
    assert (
        add_file_and_create_analysis("across", -5, 0)
        .store(catalog.KUCOIN_TIMING)
        .count()
        == 1
    )
    manifest._collect_input_stats.cache_clear()
    with unreadable(feed_dir.iterdir()):
        next_analysis = add_file_and_create_analysis("next day", HOUR, DAY)
        assert next_analysis.is_stored(catalog.KUCOIN_TIMING)
    ((period, (source,)),) = next_analysis.sources(catalog.KUCOIN_TIMING).items()
    assert (period, Path(source.path).name) == (DEFAULT_SETTINGS.session, "across")
    assert not add_file_and_create_analysis("late", HOUR - 1).is_stored(
        catalog.KUCOIN_TIMING
    )


def test_rejects_non_event_time_partitions_unless_configured(spark, tmp_path):
    for hour, offset in ((START, -MINUTE), (START + HOUR, 0)):
        partition_dir = tmp_path / "kucoin_ticks.parquet" / hour_partition_dir(hour)
        partition_dir.mkdir(parents=True)
        pq.write_table(
            to_arrow_table([tick(1, offset, offset)]), partition_dir / "0.parquet"
        )
    with pytest.raises(ValueError, match="event times outside its folder"):
        kucoin_timing(spark, str(tmp_path))
    no_pruning_spark = spark.newSession()
    no_pruning_spark.conf.set(TRUST_FOLDER_NAMES_KEY, False)
    assert (
        Feeds(no_pruning_spark, str(tmp_path))
        .during([DEFAULT_SETTINGS.session])
        .row_count("kucoin_ticks")
        == 1
    )


def test_message_uniqueness_considers_ticks_in_other_hours(spark, tmp_path):
    other_hour_tick = binance_tick(1, 0, 1, **{TIME: START - 5 * HOUR})
    ticks = [
        other_hour_tick,
        binance_tick(1, 0, 2),
        binance_tick(2, 5, 5),
        binance_tick(3, DAY, DAY),
    ]
    pairs_df = unique_pairs(spark, write_archive(tmp_path, binance_ticks=ticks))
    assert [row["binanceSequence"] for row in to_records(pairs_df)] == [2]
    assert len(pairs_df.inputFiles()) == 2


def test_refreshes_only_tables_with_new_input_in_range(spark, built, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    out_dir = str(tmp_path / "out")
    late_ticks = [tables["binance_ticks"].pop() for _ in range(100)]
    archive = write_archive(tmp_path, **tables)

    def refresh_tables() -> set[str]:
        report = to_records(analyse_archive_range(spark, archive, out_dir=out_dir))
        return {row["table_name"] for row in report if row["refreshed"]}

    assert len(refresh_tables()) == 13
    files = set(Path(out_dir).glob("*/hour=*/*.parquet"))
    for feed in FEEDS:
        append_hourly_ticks(
            tmp_path, feed, [tick(1, DAY, DAY), tick(1, HOUR, HOUR), tick(1, -1, -1)]
        )
    assert refresh_tables() == set()
    append_hourly_ticks(tmp_path, "binance_ticks", late_ticks)
    unchanged_tables = {table.name for table in catalog.FULL_ANALYSIS[1:6]}
    assert (
        refresh_tables()
        == {table.name for table in catalog.FULL_ANALYSIS} - unchanged_tables
    )
    assert all(file.exists() for file in files if file.parts[-3] in unchanged_tables)
    assert_same_stores(out_dir, built)
