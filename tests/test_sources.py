"""Tests for feed readers, table storage and staging."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_records, to_records
from tests.feeds import START, to_arrow_table, generate_edge_case_tables, make_df, tick
from twinclock.columns import STREAM_KEY, TIME
from twinclock.settings import MINUTE, Period, instant
from twinclock.sources.feeds import Feeds
from twinclock.sources.files import DataFile, Folder
from twinclock.sources.schemas import DELIVERY_SCHEMA, TICK_SCHEMA, SchemaError
from twinclock.sources.scratch import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_BROADCAST_ROWS_KEY,
    stage_lookup,
    create_scratch_folder,
    stage,
    stage_with_cleanup,
    staging_scope,
)
from twinclock.sources.sinks import append_hourly
from twinclock.sources.tables import TableLayout, Table

LAYOUT = TableLayout("ticks", TICK_SCHEMA, cluster_by=STREAM_KEY)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return LAYOUT.at(spark, str(tmp_path))


def make_ticks_at_minutes(spark, *minutes: int, **overrides):
    return make_df(
        spark, [tick(minute, minute * MINUTE, None, **overrides) for minute in minutes]
    )


def collect_minutes(rows) -> list[int]:
    return sorted(row["sequence"] for row in to_records(rows))


def between(start_minute: int, end_minute: int) -> Period:
    return Period(START + start_minute * MINUTE, START + end_minute * MINUTE)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    ticks = to_arrow_table([tick(1, 0, 1)]).drop_columns(["value", "sequence"])
    pq.write_table(
        ticks.append_column("sequence", [["1"]]), tmp_path / "kucoin_ticks.parquet"
    )
    with pytest.raises(
        SchemaError, match="value is missing; sequence is string, not bigint"
    ):
        Feeds(spark, str(tmp_path)).check("kucoin_ticks")


@pytest.mark.parametrize("bad", range(3))
def test_schema_is_validated_for_every_file_in_directory(spark, tmp_path, bad):
    folder = tmp_path / "kucoin_ticks.parquet"
    ticks = to_arrow_table([tick(1, 0, 1)])
    folder.mkdir()
    for index in range(3):
        file_ticks = ticks.drop_columns("value") if index == bad else ticks
        pq.write_table(file_ticks, folder / f"{index}.parquet")
    with pytest.raises(SchemaError, match=f"{bad}.parquet: value is missing"):
        Feeds(spark, str(tmp_path)).check("kucoin_ticks")


def test_accepts_extra_columns_reordered_columns_and_naive_timestamps(spark, tmp_path):
    ticks = to_arrow_table([tick(1, 0, 1)])
    naive_ticks = ticks.drop_columns(TIME).append_column(
        TIME, ticks[TIME].cast(pa.timestamp("us"))
    )
    pq.write_table(
        naive_ticks.append_column("note", [["x"]]), tmp_path / "kucoin_ticks.parquet"
    )
    result_df = Feeds(spark, str(tmp_path)).kucoin
    assert result_df.schema == TICK_SCHEMA
    assert to_records(result_df) == [tick(1, 0, 1)]


def test_rows_round_trip_through_clustered_hourly_partitions(spark, table):
    extreme_times = [instant("1969-12-31 23:59"), instant("9999-12-31 23:00")]
    ticks = generate_edge_case_tables(seed=2)["kucoin_ticks"] + [
        tick(1, 0, 0, **{TIME: t}) for t in extreme_times
    ]
    table.append(make_df(spark, ticks))
    assert_same_records(to_records(table.read()), ticks)
    files = [Path(urlparse(file).path) for file in table.read().inputFiles()]
    partitions = {file.parent.name for file in files}
    assert {"hour=1969123123", "hour=2026030314", "hour=9999123123"} < partitions
    for file in files:
        keys = [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(STREAM_KEY).to_pylist()
        ]
        assert keys == sorted(keys)


def test_read_prunes_hourly_partitions_outside_period(spark, table):
    table.append(make_ticks_at_minutes(spark, -1, 0, 30, 59, 60))
    result_df = table.read(between(30, 60))
    assert collect_minutes(result_df) == [30, 59]
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "hour=2026030314"
    }


def test_replace_period_preserves_rows_outside_period(spark, table):
    table.append(make_ticks_at_minutes(spark, 5, 10, 20, 70))
    second_hour_files = table.read(between(60, 120)).inputFiles()
    table.replace_period(between(10, 20), make_ticks_at_minutes(spark, 9, 15))
    assert collect_minutes(table.read()) == [5, 15, 20, 70]
    assert table.read(between(60, 120)).inputFiles() == second_hour_files


def test_table_directory_is_plain_parquet_with_only_current_rows_even_when_empty(
    spark, table
):
    for minutes in ((1, 61), (2, 3), (), (4,)):
        table.replace_all(make_ticks_at_minutes(spark, *minutes))
        assert collect_minutes(spark.read.parquet(table.path)) == list(minutes)
        assert collect_minutes(pq.read_table(table.path, columns=["sequence"])) == list(
            minutes
        )
    retired_df = spark.read.parquet(
        f"{Path(table.path).parent}/_retired/ticks", recursiveFileLookup=True
    )
    assert collect_minutes(retired_df) == [1, 2, 3, 61]


def test_replace_period_does_not_rewrite_adjacent_period(spark, table):
    table.replace_period(between(0, 10), make_ticks_at_minutes(spark, 5))
    original_files = set(table.read().inputFiles())
    table.replace_period(between(10, 20), make_ticks_at_minutes(spark, 15))
    assert collect_minutes(table.read()) == [5, 15]
    assert original_files < set(table.read().inputFiles())


def test_replace_groups_rewrites_only_affected_partitions_and_can_empty_them(
    spark, tmp_path
):
    table = replace(LAYOUT, slot=10 * MINUTE).at(spark, str(tmp_path))
    table.append(make_ticks_at_minutes(spark, 1, 2, 15, 25))
    unaffected_files = table.read(between(20, 30)).inputFiles()
    deleted_df = make_ticks_at_minutes(spark, 1, 15)
    table.replace_groups(
        deleted_df.select("sequence"),
        make_ticks_at_minutes(spark, 3),
        table.slots_of(deleted_df),
    )
    assert collect_minutes(table.read()) == [2, 3, 25]
    assert table.read(between(20, 30)).inputFiles() == unaffected_files


def test_batched_append_commits_each_batch_and_sets_markers_on_last_commit(
    spark, table, crash_before_commit
):
    with crash_before_commit(3):
        table.append_lots(
            make_ticks_at_minutes(spark, 0, 1, 2, 60, 61),
            F.col("sequence") % 3,
            {"done": 1},
        )
    assert (
        collect_minutes(table.read()) == [0, 1, 60, 61] and table.mark("done") is None
    )
    table.append_lots(
        make_ticks_at_minutes(spark, 2, 3), F.col("sequence") % 3, {"done": 2}
    )
    assert collect_minutes(table.read()) == [0, 1, 2, 3, 60, 61]
    assert table.version == 4 and table.mark("done") == 2
    table.compact()
    assert len(table.files()) == 2


def test_batched_append_of_empty_input_leaves_table_readable(spark, table):
    table.append_lots(make_ticks_at_minutes(spark), F.col("sequence") % 3, {"done": 1})
    assert spark.read.parquet(table.path).count() == 0 and table.mark("done") == 1


def test_batched_append_expands_counted_rows(spark, tmp_path):
    counted_df = make_ticks_at_minutes(spark, 1, 2).withColumn(
        "copies", F.col("sequence") * 20_000
    )
    table = replace(LAYOUT, schema=counted_df.schema, counted=True).at(
        spark, str(tmp_path)
    )
    table.append_lots(counted_df, F.col("copies"))
    assert dict(table.read().groupBy("sequence").count().collect()) == {
        1: 20_000,
        2: 40_000,
    }
    assert table.version == 2


def test_compaction_merges_only_fragmented_partitions_and_preserves_rows_and_markers(
    spark, table
):
    for minutes in [(1, 61), (2, 62), (3,)]:
        table.append(make_ticks_at_minutes(spark, *minutes), {"last": minutes[0]})
    second_hour_files = table.read(between(60, 120)).inputFiles()
    table.compact(max_writes=2)
    assert len(table.read(between(0, 60)).inputFiles()) == 1
    assert set(table.read(between(60, 120)).inputFiles()) == set(second_hour_files)
    assert (collect_minutes(table.read()), table.mark("last")) == ([1, 2, 3, 61, 62], 3)


def test_uncommitted_write_is_not_visible(spark, table, crash_before_commit):
    first = DataFile("first", 1, 1)
    second = DataFile("second", 1, 1)
    table.append(make_ticks_at_minutes(spark, 1), sources=[first])
    with crash_before_commit(1):
        table.append(make_ticks_at_minutes(spark, 2), sources=[second])
    assert collect_minutes(spark.read.parquet(table.path)) == [1]
    assert table.unseen([first, second]) == [second]
    with pytest.raises(ValueError, match="first has changed"):
        table.unseen([first._replace(size=2)])


@pytest.mark.parametrize("moves", range(1, 6))
def test_interrupted_file_swap_is_completed_on_next_read(spark, table, moves):
    original_move = Folder.move
    remaining_moves = iter(range(moves))

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        if next(remaining_moves, None) is None:
            raise OSError("simulated crash")
        original_move(folder, source, target)

    table.append(make_ticks_at_minutes(spark, 1, 61))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Folder, "move", move_or_crash)
        table.replace_all(make_ticks_at_minutes(spark, 2, 62))
    assert collect_minutes(table.read()) == [2, 62]


def test_version_tracks_latest_commit(spark, table, tmp_path):
    for version in range(20):
        assert table.version == version
        Folder(spark, str(tmp_path)).publish_text(
            f"_commits/ticks/{version + 1}.json", "{}"
        )


def test_existing_commit_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_schema_is_validated_on_write_and_read(spark, table, tmp_path):
    with pytest.raises(SchemaError, match="value is missing"):
        table.append(make_ticks_at_minutes(spark, 1).drop("value"))
    table.append(make_ticks_at_minutes(spark, 1))
    with pytest.raises(SchemaError, match="delivery_id is missing"):
        replace(LAYOUT, schema=DELIVERY_SCHEMA).at(spark, str(tmp_path)).read()


def test_stage_writes_to_checkpoint_directory(spark):
    staged_df = stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(urlparse(checkpoint_dir).path in file for file in staged_df.inputFiles())
    assert staged_df.count() == 3


def test_staging_scope_deletes_only_its_own_files(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)

    outer_file = create_staged_file()
    with staging_scope(spark):
        scoped_file = create_staged_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (outer_file, scoped_file, create_staged_file())
    ] == [True, False, True]


def test_stage_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].where("id > 0")

    assert stage_with_cleanup(spark, compute).count() == 2
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "limit", [None, MAX_BROADCAST_ROWS_KEY, MAX_BROADCAST_BYTES_KEY]
)
def test_lookup_is_fully_staged_and_broadcast_only_within_row_and_byte_limits(
    spark, capsys, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    if limit:
        session.conf.set(limit, 4)
    lookup_df = stage_lookup(session.range(5))
    assert lookup_df.inputFiles() and lookup_df.count() == 5
    session.range(9).join(lookup_df, "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit is None)


@pytest.mark.parametrize(
    "bulky",
    [
        "array_repeat(7, 100000)",
        "named_struct('text', repeat('x', 1000000))",
        "map(1, array(repeat('x', 1000000)))",
    ],
)
def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_limit(
    spark, capsys, bulky
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_BROADCAST_BYTES_KEY, 1 << 20)
    lookup_df = stage_lookup(
        session.range(5, numPartitions=1).selectExpr("id", f"{bulky} AS bulk")
    )
    assert Path(urlparse(lookup_df.inputFiles()[0]).path).stat().st_size < 1 << 20
    session.range(9).join(lookup_df, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_full_partition_overwrite_moves_directory_instead_of_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    moved_paths = []
    original_move = Folder.move
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    table = LAYOUT.at(session, str(tmp_path))
    table.append(make_ticks_at_minutes(session, 1, 2, 3))
    monkeypatch.setattr(
        Folder,
        "move",
        lambda *args: moved_paths.append(args[1]) or original_move(*args),
    )
    table.replace_all(make_ticks_at_minutes(session, 4, 5, 61, 62))
    assert collect_minutes(table.read()) == [4, 5, 61, 62] and len(table.files()) == 4
    assert not any(path.endswith(".parquet") for path in moved_paths)


def test_append_hourly_builds_feed_that_supports_partition_pruning(spark, tmp_path):
    for minutes in ((1, 61), (2,)):
        append_hourly(
            make_ticks_at_minutes(spark, *minutes),
            f"{tmp_path}/kucoin_ticks.parquet",
            STREAM_KEY,
        )
    feeds = Feeds(spark, str(tmp_path))
    assert collect_minutes(feeds.kucoin) == [1, 2, 61]
    assert collect_minutes(feeds.during([between(0, 60)]).kucoin) == [1, 2]
