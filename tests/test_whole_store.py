"""All thirteen tables stay consistent when they are extended, corrected and published."""

import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_stores, read_stored_tables, to_records
from tests.feeds import START
from twinclock.cli import discover_jobs
from twinclock.columns import TIME
from twinclock.maintenance import jobs
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.settings import HOUR, MINUTE, SECOND, Period


def test_out_of_order_incremental_runs_match_full_run(spark, awkward, built, tmp_path):
    cutoff = START + 30 * MINUTE + SECOND
    ranges = [
        Period(cutoff, START + HOUR),
        Period(START, cutoff),
        Period(cutoff - MINUTE, cutoff + MINUTE),
    ]
    counts = to_records(
        jobs.extend_analysis_range(spark, awkward, ranges, out_dir=str(tmp_path))
    )
    assert_same_stores(tmp_path, built)
    assert all(
        map(Analysis(spark, awkward, str(tmp_path)).is_stored, catalog.FULL_ANALYSIS)
    )
    counts_by_run = {1: {}, 2: {}, 3: {}}
    for row in counts:
        counts_by_run[row["run_number"]][row["table_name"], row["minute_bucket"]] = row[
            "row_count"
        ]
    tables = read_stored_tables(built).items()
    expected = Counter(
        (name, row[TIME] // MINUTE * MINUTE) for name, rows in tables for row in rows
    )
    assert counts_by_run[2] == counts_by_run[3] == expected
    assert (
        min(minute for name, minute in counts_by_run[1] if name == "clock_comparison")
        == cutoff - SECOND
    )
