"""Streaming jobs converge to the batch result regardless of arrival order or failures."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_records, assert_same_rows, to_records
from tests.feeds import to_arrow_table, binance_tick, tick
from twinclock.maintenance.loading import REJECTED_LINES, TICK_STORE
from twinclock.plans.analysis import Analysis
from twinclock.settings import SECOND
from twinclock.sources.feeds import Feeds
from twinclock.sources.lines import decode_lines
from twinclock.sources.schemas import SchemaError
from twinclock.streaming import jobs
from twinclock.streaming.base import MicroBatch, LiveJob
from twinclock.streaming.intake import LiveDedupe
from twinclock.streaming.monitors import (
    LiveActivitySessions,
    LiveLagWindows,
    LiveLatestTicks,
)
from twinclock.streaming.revisions import (
    LiveEpisodes,
    LiveMatchReception,
    LiveMismatchMonitor,
    LiveTiming,
)

COMMITS_PER_BATCH = {
    LiveDedupe: 1,
    LiveLagWindows: 1,
    LiveLatestTicks: 1,
    LiveActivitySessions: 1,
    LiveTiming: 1,
    LiveEpisodes: 2,
    LiveMatchReception: 2,
    LiveMismatchMonitor: 3,
}


def ingest_batch(job: LiveJob, landing_dir: Path, **tables) -> None:
    """Write one file to each named input directory and run the job until they are processed."""
    for name in job.inputs:
        input_dir = landing_dir / name
        input_dir.mkdir(parents=True, exist_ok=True)
        if name in tables:
            pq.write_table(
                tables[name], input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
    job.start(str(landing_dir)).awaitTermination()


@pytest.fixture(scope="module", autouse=True)
def first_query(spark, empty, tmp_path_factory) -> None:
    """Run a warm-up query, as PySpark's lazy batch callback setup is not thread-safe."""
    ingest_batch(LiveDedupe(Analysis(spark, empty)), tmp_path_factory.mktemp("landing"))


@pytest.mark.parametrize(
    "kind", [LiveLagWindows, LiveActivitySessions], ids=lambda kind: kind.name
)
def test_replay_of_written_but_uncheckpointed_batch_is_idempotent(
    spark, empty, tmp_path, kind
):
    class FailsAfterWriting(kind):
        def apply(self, batch: MicroBatch) -> None:
            super().apply(batch)
            raise OSError("simulated crash")

    analysis = Analysis(spark, empty, str(tmp_path))
    landing_dir = tmp_path / "landing"
    with pytest.raises(Exception, match="simulated crash"):
        ingest_batch(
            FailsAfterWriting(analysis),
            landing_dir,
            kucoin_ticks=to_arrow_table([tick(1, 0, 1)]),
        )
    ingest_batch(
        kind(analysis), landing_dir, kucoin_ticks=to_arrow_table([tick(2, 5, 6)])
    )
    assert {row["message_count"] for row in to_records(kind(analysis).result())} == {2}


def test_late_tick_merges_two_sessions(spark, empty, tmp_path):
    job = LiveActivitySessions(Analysis(spark, empty))
    landing_dir = tmp_path
    ingest_batch(
        job,
        landing_dir,
        kucoin_ticks=to_arrow_table([tick(1, 0, None), tick(3, 10 * SECOND, None)]),
    )
    assert job.result().count() == 2
    ingest_batch(
        job, landing_dir, kucoin_ticks=to_arrow_table([tick(2, 5 * SECOND, None)])
    )
    assert [row["message_count"] for row in to_records(job.result())] == [3]


def test_late_arriving_match_replaces_unmatched_row(spark, empty, tmp_path):
    job = LiveMatchReception(Analysis(spark, empty))
    landing_dir = tmp_path
    ingest_batch(
        job,
        landing_dir,
        binance_ticks=to_arrow_table([binance_tick(1, 601 * SECOND, None)]),
    )
    assert [row["kucoinSequence"] for row in to_records(job.result())] == [None]
    ingest_batch(
        job, landing_dir, kucoin_ticks=to_arrow_table([tick(8, 599 * SECOND, None)])
    )
    assert [row["kucoinSequence"] for row in to_records(job.result())] == [8]


def test_live_ingest_processes_lines_exactly_once_after_crash(
    spark, awkward, tmp_path, crash_before_commit
):
    with crash_before_commit(5):
        jobs.live_ingest(spark, awkward, out_dir=str(tmp_path))
    counts_df = jobs.live_ingest(spark, awkward, out_dir=str(tmp_path))

    decoded_df = decode_lines(Feeds(spark, awkward).lines)
    groups = defaultdict(list)
    for line in to_records(decoded_df):
        minute = line["logged_at"] - line["logged_at"] % (60 * SECOND)
        groups[line["topic"], minute, line["outcome"]].append(line["line_id"])
    expected = [(*key, len(ids), min(ids), max(ids)) for key, ids in groups.items()]
    assert_same_records(
        to_records(counts_df), [dict(zip(counts_df.columns, row)) for row in expected]
    )
    for layout, operator in ((TICK_STORE, "="), (REJECTED_LINES, "!=")):
        expected_df = decoded_df.where(f"outcome {operator} 'accepted'").select(
            *layout.schema.names
        )
        assert_same_rows(
            layout.at(spark, f"{tmp_path}/live_ingest").read(), expected_df
        )


def test_table_ahead_of_checkpoint_is_rejected(spark, tmp_path):
    table = TICK_STORE.at(spark, str(tmp_path))
    MicroBatch(table.read(), 3).append_to(table, table.read())
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        MicroBatch(table.read(), 0).is_new_to(table)


@pytest.mark.parametrize(
    "kind", [LiveTiming, LiveActivitySessions], ids=lambda kind: kind.name
)
def test_one_late_tick_rewrites_one_file(spark, empty, tmp_path, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    job = kind(Analysis(session, empty, str(tmp_path / "out")))

    def list_files() -> set[Path]:
        return set(Path(job.folder).glob("*/hour=*/minute=*/*.parquet"))

    minute_starts = (0, 60 * SECOND, 120 * SECOND)
    ticks = [
        tick(1, ts, ts, symbol=symbol) for symbol in "ABCDEF" for ts in minute_starts
    ]
    ingest_batch(job, tmp_path / "landing", kucoin_ticks=to_arrow_table(ticks))
    files_before = list_files()
    ingest_batch(
        job,
        tmp_path / "landing",
        kucoin_ticks=to_arrow_table([tick(2, 5, 5, symbol="A")]),
    )
    assert (
        len(files_before) > len(minute_starts)
        and len(files_before - list_files()) == len(list_files() - files_before) == 1
    )


def test_lag_windows_are_stateless_and_reject_file_with_missing_column(
    spark, empty, tmp_path
):
    job = LiveLagWindows(Analysis(spark, empty, str(tmp_path)))
    ticks = to_arrow_table([tick(1, 0, 1)])
    ingest_batch(job, tmp_path / "landing", kucoin_ticks=ticks)
    with pytest.raises(SchemaError, match="extractionTimeMicro is missing"):
        ingest_batch(
            job,
            tmp_path / "landing",
            kucoin_ticks=ticks.drop_columns("extractionTimeMicro"),
        )
    assert not Path(job.folder, "checkpoint", "state").exists()
    assert [row["message_count"] for row in to_records(job.result())] == [1, 1]


def test_running_job_validates_file_schemas_in_each_batch(spark, empty, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "the landing"
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    job = LiveLagWindows(Analysis(session, empty))
    ticks = to_arrow_table([tick(1, 0, 1)])
    ingest_batch(job, landing_dir)
    query = job.start(str(landing_dir), processingTime="100 milliseconds")

    def ingest_file(name: str, rows) -> None:
        pq.write_table(rows, tmp_path / "draft")
        (tmp_path / "draft").rename(landing_dir / "kucoin_ticks" / name)
        query.processAllAvailable()

    try:
        ingest_file("whole.parquet", ticks)
        with pytest.raises(Exception, match="short.parquet: value is missing"):
            ingest_file("short.parquet", ticks.drop_columns("value"))
    finally:
        query.stop()
    assert [row["message_count"] for row in to_records(job.result())] == [1, 1]
