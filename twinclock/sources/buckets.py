"""Copies of hourly partitions, bucketed on a join key to avoid a shuffle.

A stored table is clustered by symbol for reads, and its files cannot also be laid out by join key.
Each hour's bucketed copy is therefore stored as a partial result, valid until that hour changes.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from twinclock.counted import first_copies
from twinclock.session import ESTIMATED_ROW_BYTES, bounded_tasks, get_max_task_bytes
from twinclock.settings import Period
from twinclock.sources.files import to_sql_literal
from twinclock.sources.partials import PartialAggregate, get_partials_folder
from twinclock.sources.tables import Table

_BUCKET_KIND_PREFIX = "buckets-"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. Dropping an external table keeps its files.
    """
    table_name = f"twinclock_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class _BucketedCopy(PartialAggregate):
    keys: Sequence[str]

    @property
    def count(self) -> int:
        return int(self.kind.removeprefix(_BUCKET_KIND_PREFIX))

    def _write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        # Repartitioning and bucketing use the same hash, so a multiple of the bucket count
        # makes each task write to a single bucket.
        files_per_bucket = (
            df.count() * ESTIMATED_ROW_BYTES // (self.count * get_max_task_bytes(spark))
            + 1
        )
        repartitioned_df = df.repartition(self.count * files_per_bucket, *self.keys)
        writer = repartitioned_df.write.bucketBy(self.count, *self.keys)
        with _temp_table_name(spark) as table_name, bounded_tasks(spark):
            writer.saveAsTable(table_name, "parquet", partitionBy="hour", path=path)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        base_path = f"{self._folder(table).path}/"
        path_glob = (
            base_path
            + "{"
            + ",".join(folder.removeprefix(base_path) for folder in folders)
            + "}"
        )
        with _temp_table_name(table.spark) as table_name:
            table.spark.sql(
                f"CREATE TABLE {table_name} ({table.layout.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
                f" LOCATION {to_sql_literal(path_glob)}"
            )
            return table.spark.table(table_name)


def ensure_buckets(
    table: Table, keys: Sequence[str], num_buckets: int, period: Period
) -> None:
    """Write a deduplicated, bucketed copy of each hour in the period that does not have one."""
    _BucketedCopy(f"{_BUCKET_KIND_PREFIX}{num_buckets}", first_copies, keys).update(
        table, [period]
    )


def read_counted(
    table: Table, keys: Sequence[str], periods: Sequence[Period]
) -> DataFrame:
    """Read deduplicated rows from the hours that overlap the periods.

    Uses the bucketed copies if every hour has one.
    """
    kinds = [
        kind
        for kind in get_partials_folder(table).children("")
        if kind.startswith(_BUCKET_KIND_PREFIX)
    ]
    for bucketed_copy in (_BucketedCopy(kind, first_copies, keys) for kind in kinds):
        folders = list(bucketed_copy.found(table, periods).values())
        if folders and all(folders):
            return bucketed_copy.scan(table, folders)
    return first_copies(table.read_around(periods))
