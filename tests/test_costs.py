"""Tests that jobs over an entire store skip work that does not affect their output."""

import shutil
from pathlib import Path

import pytest

from tests.compare import to_records
from tests.feeds import make_df, tick
from twinclock.columns import STREAM_KEY
from twinclock.maintenance.loading import TICK_STORE
from twinclock.sources.sinks import append_hourly


def make_steady_ticks() -> list[dict]:
    return [tick(n, n * 1000 + n % 7, n * 1000 + 500 + n % 13) for n in range(20_000)]


def stored_bytes(path: Path | str) -> int:
    return sum(file.stat().st_size for file in Path(path).glob("*/*.parquet"))


def test_table_compresses_increasing_timestamps(spark, tmp_path):
    table = TICK_STORE.at(spark, str(tmp_path))
    ticks = make_steady_ticks()
    table.append(make_df(spark, ticks))
    assert sorted(to_records(table.read()), key=lambda row: row["sequence"]) == ticks
    assert stored_bytes(table.path) < 4 * len(ticks)


def test_archive_compresses_increasing_timestamps(spark, tmp_path):
    ticks = make_steady_ticks()
    append_hourly(make_df(spark, ticks), str(tmp_path), STREAM_KEY)
    assert spark.read.parquet(str(tmp_path)).count() == len(ticks)
    assert stored_bytes(tmp_path) < 4 * len(ticks)
