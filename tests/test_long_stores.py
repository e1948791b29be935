"""In a multi-hour store, summaries cover all partitions and repairs read only the affected ones."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import (
    assert_approx_quantile,
    assert_same_records,
    read_stored_tables,
    to_records,
)
from tests.feeds import (
    START,
    binance_tick,
    make_df,
    hour_partition_dir,
    tick,
    unreadable,
    write_archive,
)
from twinclock.columns import RECEPTION, STREAM_KEY, TIME
from twinclock.functions.ticks import without_hyphens
from twinclock.maintenance.loading import TICK_STORE
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.plans.jobs import full_analysis_run, stream_metrics
from twinclock.session import run_concurrently
from twinclock.settings import ALL_TIME, DEFAULT_SETTINGS, HOUR, MINUTE, Period
from twinclock.sources.zones import CLOCK_BITS, ZoneMap

HOURS = 9
SESSION_PERIOD = Period(START, START + HOURS * HOUR)
SETTINGS = replace(
    DEFAULT_SETTINGS,
    session=SESSION_PERIOD,
    matching=SESSION_PERIOD,
    regime_cut=START + 9 * MINUTE,
)


def make_long_feeds() -> dict[str, list[dict]]:
    """Build feeds with bursts in every hour and a few ticks that join across distant partitions."""
    rng = random.Random(3)
    tables = {"binance_ticks": [], "kucoin_ticks": []}
    for feed, make_tick in zip(tables, (binance_tick, tick)):
        for minute in [
            60 * hour + offset for hour in range(HOURS) for offset in (1, 30, 60)
        ]:
            for n in range(8):
                received_at = minute * MINUTE - 900 + 100 * n
                value = 100.0 + rng.randrange(3)
                row = make_tick(
                    minute * 100 + n,
                    received_at,
                    received_at + n * rng.randrange(90),
                    value=value,
                )
                tables[feed].append(row)
    binance, kucoin = tables.values()
    # Hour 1 reuses a sequence number from hour 4; hours 3 and 8 duplicate ticks from hours 4 and 1.
    binance.append(binance_tick(27_003, HOUR + 20 * MINUTE, HOUR + 20 * MINUTE))
    kucoin.append(
        tick(5, 270 * MINUTE - 600, 270 * MINUTE, **{TIME: START + 200 * MINUTE})
    )
    binance.append(binance[35] | {TIME: START + 8 * HOUR + 10 * MINUTE})
    cadence = {"symbol": "AB-CD", "name": "mid_price", "regime": "high"}
    gaps = {"q_d_arrival_p50": 100.0, "q_d_extraction_p50": 100.0}
    return tables | {"kucoin_cadence": [cadence | gaps]}


def list_partition_files(hours: list[int], *folders) -> list[Path]:
    patterns = [
        f"*/{hour_partition_dir(START + hour * HOUR)}/*.parquet" for hour in hours
    ]
    files = [
        file
        for folder in folders
        for pattern in patterns
        for file in Path(folder).glob(pattern)
    ]
    all_time_tables = {
        catalog.STREAM_METRICS.name,
        catalog.PERSISTENT_RUN_QUANTILES.name,
    }
    return [file for file in files if file.parts[-3] not in all_time_tables]


def assert_summaries_agree(spark, data_dir: str, out_dir: str) -> None:
    """Assert that each stored summary matches a full recompute from its stored inputs."""
    stored = read_stored_tables(out_dir)

    def check_summary(table) -> None:
        input_paths = {
            source.name: f"{out_dir}/{source.name}" for source in table.inputs
        }
        expected_df = Analysis(spark, data_dir, given=input_paths).rows(table)
        assert_same_records(stored[table.name], to_records(expected_df))

    run_concurrently(spark, check_summary, catalog.SUMMARY_TABLES)


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("long")
    archive = write_archive(folder, **make_long_feeds())
    full_analysis_run(spark, archive, out_dir=f"{folder}/out", settings=SETTINGS)
    return f"{folder}/out"


def test_zone_map_selects_only_matching_partitions_despite_outliers(spark, tmp_path):
    table = TICK_STORE.at(spark, str(tmp_path))
    zone_map = ZoneMap(without_hyphens, {RECEPTION: CLOCK_BITS})
    outlier = tick(9, 7 * HOUR, None, **{TIME: START})
    table.append(
        make_df(spark, [outlier, *[tick(n, n * HOUR, None) for n in range(9)]])
    )

    def find_matching_hours(*keys: tuple[int, str]) -> list[int]:
        keys_df = spark.createDataFrame(
            [(START + hour * HOUR, symbol) for hour, symbol in keys]
        )
        periods = zone_map.periods(table, RECEPTION, keys_df, ALL_TIME)
        return [
            (ts - START) // HOUR
            for period in periods
            for ts in range(period.start, period.end, HOUR)
        ]

    assert find_matching_hours((3, "ABCD"), (4, "ABCD"), (5, "other")) == [3, 4]
    table.append(make_df(spark, [outlier | {TIME: START + 2 * HOUR}]))
    with unreadable(list_partition_files([0, 1, *range(3, 9)], tmp_path)):
        assert find_matching_hours((7, "ABCD")) == [0, 2, 7]


def test_summaries_cover_entire_store_after_overlapping_rerun(
    spark, recorded, tmp_path
):
    overlap = Period(START + 10 * MINUTE, START + 40 * MINUTE)
    out_dir = str(tmp_path)
    for settings in (
        DEFAULT_SETTINGS,
        replace(DEFAULT_SETTINGS, session=overlap, matching=overlap),
    ):
        full_analysis_run(spark, recorded, out_dir=out_dir, settings=settings)
    assert_summaries_agree(spark, recorded, out_dir)
    stored = read_stored_tables(out_dir)
    key_cols = [*STREAM_KEY, "regime"]
    counts = {
        tuple(map(row.get, key_cols)): row["message_count"]
        for row in stored["stream_metrics"]
    }
    assert counts == Counter(
        tuple(map(row.get, key_cols)) for row in stored["kucoin_timing"]
    )
    assert len(stored["relative_deciles"]) == 40


def test_standalone_summary_job_merges_sessions_without_reading_earlier_partitions(
    spark, tmp_path
):
    rng = random.Random(1)
    lags = [[rng.randrange(1000 * size) for _ in range(size)] for size in (9000, 3000)]
    ticks = [
        tick(n, 2 * session_index * HOUR + n, 2 * session_index * HOUR + n + lag)
        for session_index, session_lags in enumerate(lags)
        for n, lag in enumerate(session_lags)
    ]
    archive = write_archive(tmp_path, kucoin_ticks=ticks)
    out_dir = str(tmp_path / "out")
    stream_metrics(spark, archive, out_dir=out_dir)
    later_session = Period(START + 2 * HOUR, START + 3 * HOUR)
    settings = replace(
        DEFAULT_SETTINGS,
        session=later_session,
        regime_cut=later_session.start + 10 * MINUTE,
    )
    with unreadable(list_partition_files([0], archive, out_dir)):
        rows = to_records(
            stream_metrics(spark, archive, out_dir=out_dir, settings=settings)
        )
    assert sorted(row["run_sign"] for row in rows) == [-1, 1]
    for row in rows:
        assert (row[TIME], row["message_count"]) == (START, 12_000)
        assert row["message_rate_per_second"] == 12_000 / (40 * 60)
        assert_approx_quantile(row["p95_d0_micro"], sorted(lags[0] + lags[1]), 0.95)
    first_analysis = Analysis(spark, archive, out_dir)
    assert first_analysis.is_stored(catalog.STREAM_METRICS)
    first_analysis.store(catalog.KUCOIN_TIMING)
    assert not first_analysis.is_stored(catalog.STREAM_METRICS)
