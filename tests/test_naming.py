"""The generated SQL scripts register every table in a Spark session without this library."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import to_records
from tests.feeds import (
    START,
    append_hourly_ticks,
    to_arrow_table,
    make_df,
    hour_partition_dir,
    tick,
    unreadable,
    write_archive,
)
from twinclock.maintenance.jobs import catalog_stored_tables
from twinclock.maintenance.loading import FEED_COPIES, sync_input_copy
from twinclock.maintenance.naming import write_scripts
from twinclock.settings import HOUR
from twinclock.sources.feeds import Feeds
from twinclock.sources.files import Folder
from twinclock.sources.schemas import TICK_SCHEMA

INPUTS = ("binance_ticks", "kucoin_ticks", "kucoin_cadence")


def run(session, script: Path) -> None:
    for statement in filter(str.strip, script.read_text().split(";")):
        session.sql(statement)


def test_empty_tables_report_zero_row_and_null_counts(spark, empty):
    column_stats = to_records(catalog_stored_tables(spark, empty))
    assert len({row["table_name"] for row in column_stats}) == 16
    assert {(row["row_count"], row["null_count"]) for row in column_stats} == {(0, 0)}


@pytest.mark.parametrize(
    "script, kind", [("views.sql", "VIEW"), ("tables.sql", "TABLE")]
)
def test_rerunning_ddl_script_reflects_table_changes(spark, tmp_path, script, kind):
    out_dir = tmp_path / "it's out"
    table = FEED_COPIES[1].at(spark, str(out_dir))
    new_session = spark.newSession()
    table.append(make_df(spark, [tick(1, 0, 0)]))
    write_scripts(Folder(spark, str(out_dir)), {table: TICK_SCHEMA.names})

    def query_sequences(condition: str = "true") -> list[int]:
        run(new_session, out_dir / script)
        df = new_session.sql(f"SELECT sequence FROM kucoin_ticks WHERE {condition}")
        return sorted(sequence for (sequence,) in df.collect())

    try:
        assert query_sequences() == query_sequences() == [1]
        table.append(make_df(spark, [tick(2, HOUR, 0)]))
        with unreadable(out_dir.glob(f"*/{hour_partition_dir(START)}/*.parquet")):
            assert query_sequences("hour = 2026030315") == [2]
        assert query_sequences() == [1, 2]
        table.replace_all(make_df(spark, [tick(3, 0, 0)]))
        assert query_sequences() == [3]
    finally:
        new_session.sql(f"DROP {kind} kucoin_ticks")
    assert table.read().count() == 1


def test_feed_copy_syncs_added_and_rewritten_files(spark, tmp_path):
    archive = write_archive(tmp_path, kucoin_ticks=[tick(1, 0, 0)])
    out_dir = f"{tmp_path}/out"
    table = FEED_COPIES[1].at(spark, out_dir)

    def sync_and_read_sequences() -> list[int]:
        sync_input_copy(table, Feeds(spark, archive, out_dir))
        return sorted(row["sequence"] for row in to_records(table.read()))

    assert (
        sync_and_read_sequences() == sync_and_read_sequences() == [1]
        and table.version == 1
    )
    initial_files = table.files()
    append_hourly_ticks(tmp_path, "kucoin_ticks", [tick(2, 0, 0)])
    assert sync_and_read_sequences() == [1, 2] and set(initial_files) < set(
        table.files()
    )
    pq.write_table(
        to_arrow_table([tick(3, 0, 0)] * 2), next(tmp_path.glob("kucoin*/*/0.parquet"))
    )
    assert sync_and_read_sequences() == [2, 3, 3]
