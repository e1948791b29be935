"""Stored tables end up correct regardless of update order or where a job is interrupted."""

from dataclasses import replace
from itertools import compress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_records, run_sql
from tests.feeds import (
    START,
    to_arrow_table,
    binance_tick,
    make_delivery,
    tick,
    write_feeds,
)
from twinclock.definitions import get_definition_sql
from twinclock.maintenance import jobs
from twinclock.maintenance.backfill import MATCH_PROGRESS
from twinclock.maintenance.loading import TICK_STORE
from twinclock.maintenance.validation import QUARANTINE
from twinclock.plans import catalog
from twinclock.plans.analysis import DerivedTable
from twinclock.plans.jobs import (
    clock_comparison,
    episodes,
    full_analysis_run,
    kucoin_timing,
)
from twinclock.settings import DEFAULT_SETTINGS, HOUR, MINUTE, SECOND, Period
from twinclock.sources.feeds import Feeds
from twinclock.sources.schemas import SchemaError


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def minute_period(start_minute: float, end_minute: float) -> Period:
    return Period(
        START + round(start_minute * MINUTE), START + round(end_minute * MINUTE)
    )


def assert_stored_matches_sql(
    spark, table: DerivedTable, out_dir: str, data_dir: str
) -> None:
    stored_df = table.published(table.layout.at(spark, out_dir).read())
    assert_same_rows(stored_df, run_sql(data_dir, get_definition_sql(table.name)))


def write_merged_feeds(data_dir: str, target_dir) -> str:
    """Write a data directory with late KuCoin ticks merged in using the SQL definition."""
    merged_ticks = run_sql(data_dir, get_definition_sql("merge_late_ticks"))
    return write_feeds(target_dir, kucoin_ticks=to_records(merged_ticks))


def test_full_run_validates_all_input_schemas_before_writing(spark, tmp_path, out):
    data_dir = write_feeds(tmp_path / "data")
    pq.write_table(to_arrow_table([]), f"{data_dir}/kucoin_cadence.parquet")
    with pytest.raises(SchemaError, match="q_d_arrival_p50 is missing"):
        full_analysis_run(spark, data_dir, out_dir=out)
    assert not (tmp_path / "out").exists()


def test_full_run_for_next_half_hour_preserves_existing_files(spark, awkward, out):
    def run_and_list_files(period: Period) -> set[Path]:
        settings = replace(DEFAULT_SETTINGS, session=period, matching=period)
        summary = to_records(
            full_analysis_run(spark, awkward, out_dir=out, settings=settings)
        )
        assert all(row["row_count"] for row in summary)
        return set(Path(out).glob("*/hour=*/*.parquet"))

    assert run_and_list_files(minute_period(0, 30)) < run_and_list_files(
        minute_period(30, 60)
    )


def test_sessions_in_different_hours_share_a_table(spark, tmp_path, out):
    data_dir = write_feeds(
        tmp_path / "data", kucoin_ticks=[tick(1, 0, 1), tick(2, HOUR, HOUR)]
    )
    next_hour = Period(START + HOUR, START + 2 * HOUR)
    for settings in (
        DEFAULT_SETTINGS,
        replace(DEFAULT_SETTINGS, session=next_hour, matching=next_hour),
        DEFAULT_SETTINGS,
    ):
        assert (
            kucoin_timing(spark, data_dir, out_dir=out, settings=settings).count() == 1
        )
    assert catalog.KUCOIN_TIMING.layout.at(spark, out).read().count() == 2


def test_load_retried_after_crash_writes_each_feed_exactly_once(
    spark, awkward, out, crash_before_commit
):
    with crash_before_commit(2):
        jobs.hourly_tick_store(spark, awkward, out_dir=out)
    jobs.hourly_tick_store(spark, awkward, out_dir=out)
    assert_same_rows(TICK_STORE.at(spark, out).read(), Feeds(spark, awkward).ticks)


def test_quarantine_lists_violated_rules_per_tick(spark, tmp_path, out):
    ticks = [
        tick(1, 0, 5),
        *[tick(2, 10, 15)] * 3,
        tick(2, 10, 99),
        tick(3, 20, 19, value=0.0),
    ]
    jobs.validate_ticks(
        spark, write_feeds(tmp_path / "data", kucoin_ticks=ticks), out_dir=out
    )
    quarantined = to_records(QUARANTINE.at(spark, out).read())
    assert sorted(
        (row["sequence"], row["rules"], row["copies"]) for row in quarantined
    ) == [
        (2, ["repeated_message"], 1),
        (2, ["repeated_row", "repeated_message"], 2),
        (3, ["negative_lag", "bad_price"], 1),
    ]


def test_refresh_recomputes_only_affected_minutes(spark, tmp_path, out):
    ticks = [tick(1, 0, 1), tick(2, 5, 9), tick(3, MINUTE, MINUTE)]
    late_ticks = [make_delivery(1, 0, tick(4, MINUTE + 5, MINUTE + 7))]
    data_dir = write_feeds(tmp_path / "data", kucoin_ticks=ticks, late_ticks=late_ticks)
    episodes(spark, data_dir, out_dir=out)
    table = catalog.EPISODES.layout.at(spark, out)
    table.replace_all(table.read().withColumn("run_median_size_micro", F.lit(-1.0)))
    refreshed = to_records(jobs.refresh_episodes_late(spark, data_dir, out_dir=out))
    assert sorted(row["run_median_size_micro"] for row in refreshed) == [-1, 2]


def test_late_kucoin_tick_updates_matches_in_next_chunk(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        binance_ticks=[binance_tick(n, n * SECOND, n * SECOND) for n in (5, 45, 65)],
        late_ticks=[make_delivery(1, 0, tick(9, 10 * SECOND, 10 * SECOND))],
    )
    changes = to_records(jobs.refresh_matches_late(spark, data_dir))
    actual = {
        (r["binanceSequence"], r["kucoinSequence"], r["count_change"]) for r in changes
    }
    assert actual == {(45, None, -1), (45, 9, 1)}
