"""Staging of intermediate results in storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from twinclock.sources.files import Folder

MAX_BROADCAST_ROWS_KEY = "spark.twinclock.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES_KEY = "spark.twinclock.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20

# Spark allocates a slot of this size for every value. Variable-length data takes extra space.
_SLOT_BYTES = 8

_staging_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinclock-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary("twinclock")


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within this context on exit, so scratch files do not accumulate."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary(
        "twinclock"
    ) as staging_dir:
        token = _staging_scope.set(staging_dir)
        try:
            yield
        finally:
            _staging_scope.reset(token)


def _new_staging_path(spark: SparkSession) -> str:
    return f"{_staging_scope.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` to Parquet and return a DataFrame that reads it back.

    This truncates the lineage of a result that is read several times. Parquet is preferred over
    ``checkpoint()`` because it supports column pruning and gives the planner size statistics.
    """
    return _write_and_read_back(df, _new_staging_path(df.sparkSession), *partition_by)


def stage_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Materialize zero or more DataFrames one at a time and return their union."""
    path = _new_staging_path(spark)
    Folder(spark, path).make("")
    for df in dfs:
        df.write.parquet(path, "append")
    return spark.read.schema(schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    path = _new_staging_path(spark)
    with staging_scope(spark):
        return _write_and_read_back(compute(), path)


def _estimate_uncompressed_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            size = slot_bytes + F.octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_uncompressed_bytes(value[f.name], f.dataType)
                    for f in data_type
                ),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            size = F.aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_uncompressed_bytes(x, element_type),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size = _estimate_uncompressed_bytes(
                F.map_entries(value), ArrayType(entry_type)
            )
        case _:
            size = slot_bytes
    return F.coalesce(size, slot_bytes)


def stage_lookup(df: DataFrame) -> DataFrame:
    """Stage a lookup table and add a broadcast hint if it is within the size and row limits.

    The size limit applies to uncompressed rows, since repetitive data compresses to almost nothing.
    """
    spark = df.sparkSession
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    max_rows = int(
        spark.conf.get(MAX_BROADCAST_ROWS_KEY, str(DEFAULT_MAX_BROADCAST_ROWS))
    )
    path = _new_staging_path(spark)
    staged_df = _write_and_read_back(df, path)
    if Folder(spark, path).size() > max_bytes:
        return staged_df
    row_bytes = _estimate_uncompressed_bytes(F.struct("*"), df.schema)
    row_count, total_bytes = staged_df.agg(F.count("*"), F.sum(row_bytes)).first()
    return (
        F.broadcast(staged_df)
        if row_count <= max_rows and (total_bytes or 0) <= max_bytes
        else staged_df
    )
