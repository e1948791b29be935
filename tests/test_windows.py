"""Time-window queries on an archive or store match pre-filtered input and prune other partitions."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.feeds import (
    START,
    generate_edge_case_tables,
    hour_partition_dir,
    tick,
    unreadable,
    write_archive,
    write_feeds,
)
from twinclock.cli import discover_jobs
from twinclock.columns import FEEDS, TIME
from twinclock.definitions import get_definition_sql
from twinclock.plans.jobs import stream_metrics, window_stream_metrics
from twinclock.settings import DAY, DEFAULT_SETTINGS, HOUR, MINUTE, SECOND, Period

WINDOW = Period(START + 10 * SECOND, START + 31 * MINUTE)


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    archive_dir = tmp_path_factory.mktemp("archive")
    write_archive(archive_dir, **generate_edge_case_tables(seed=1))
    for feed in FEEDS:
        out_of_window_dir = (
            archive_dir / f"{feed}.parquet" / hour_partition_dir(START - 3 * DAY)
        )
        out_of_window_dir.mkdir()
        (out_of_window_dir / "broken.parquet").write_text("deliberately not Parquet")
    return str(archive_dir)


@pytest.fixture(scope="module")
def window_alone(tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=1)
    for feed in FEEDS:
        tables[feed] = [
            row for row in tables[feed] if WINDOW.start <= row[TIME] < WINDOW.end
        ]
    return write_feeds(tmp_path_factory.mktemp("window"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "price_bars",
        "asof_unbounded",
        "merged_tape",
        "metric_snapshots",
        "extraction_backlog",
        "extraction_capacity",
        "arrival_lateness",
        "instrument_coverage",
        "missing_sequence_ranges",
        "dedupe_ticks",
    ],
)
def test_report_over_all_ticks_respects_window(
    spark, archive, window_alone, overlapped, name
):
    def check_report(name: str) -> int:
        expected = run_sql(window_alone, get_definition_sql(name))
        assert_same_rows(discover_jobs()[name](spark, archive, window=WINDOW), expected)
        return expected.num_rows

    assert overlapped(check_report) > 0


def test_window_metrics_scan_only_boundary_partitions(spark, tmp_path):
    offsets = [
        minute * MINUTE + n * 1000 for minute in range(0, 300, 10) for n in range(9)
    ]
    ticks = [
        tick(n, offset, offset + (n * n) % modulus, symbol=symbol)
        for symbol, modulus in (("A-B", 97), ("C-D", 701))
        for n, offset in enumerate(offsets)
    ]
    data_dir = write_archive(tmp_path, kucoin_ticks=ticks)
    out_dir = str(tmp_path / "out")
    window = Period(START + 80 * MINUTE, START + 205 * MINUTE)
    settings = replace(
        DEFAULT_SETTINGS,
        session=Period(START, START + 5 * HOUR),
        regime_cut=START + 2 * HOUR,
    )

    def compute_window_metrics(period: Period | None):
        return window_stream_metrics(
            spark, data_dir, out_dir=out_dir, settings=settings, window=period
        )

    assert_same_rows(
        compute_window_metrics(None), stream_metrics(spark, data_dir, settings=settings)
    )
    expected = stream_metrics(
        spark, data_dir, settings=replace(settings, session=window)
    ).toArrow()
    non_boundary_globs = [
        f"*/{hour_partition_dir(START + n * HOUR)}/*.parquet" for n in (0, 2, 4)
    ]
    with unreadable(
        file for pattern in non_boundary_globs for file in Path(out_dir).glob(pattern)
    ):
        assert_same_rows(compute_window_metrics(window), expected)
        assert compute_window_metrics(Period(START - DAY, START)).isEmpty()
    assert expected.num_rows == 8
