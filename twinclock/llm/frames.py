"""Helpers shared by the corpus operators for materializing, extending and joining DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinclock.llm.expressions import index_array, null_to_empty
from twinclock.sources import scratch

# Composite key that identifies a document in intermediate tables, even when ids are duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Limits how many rows are held as Python objects at a time.
_ARROW_BATCH_ROWS = 256
_TILE_ROWS = 2048


def document_key_exprs() -> dict[str, Column]:
    """Return the expressions that compute the ``DOCUMENT_KEY`` columns of a document."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(null_to_empty("text")),
    }


def select_with_document_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns along with the given columns."""
    return docs.select(
        *[expr.alias(name) for name, expr in (document_key_exprs() | columns).items()]
    )


def to_utf8_bytes(text: Column | str = "text") -> Column:
    return null_to_empty(text).cast("binary")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to the shared scratch folder and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.stage(df, *partition_by)


def materialize_result(
    compute: Callable[..., DataFrame], df: DataFrame, *args
) -> DataFrame:
    """Materialize ``compute(df, *args)`` and free all of its intermediate scratch space."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.stage_with_cleanup(df.sparkSession, lambda: compute(df, *args))


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but add a broadcast hint if the table's measured size is small."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.stage_lookup(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "fields")
    with_struct = df.withColumn(name, struct)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def with_lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table and add columns derived from it, avoiding column name collisions.

    Args:
        join_keys: maps each lookup key column to an expression over ``df``. The join is null-safe.
        build_columns: builds the new columns from the lookup row, a struct (null if unmatched).
    """
    key_col = unique_column_name(df, "keys")
    entry_col = unique_column_name(df, "entry")
    keyed = df.withColumn(
        key_col, F.struct(*[expr.alias(key) for key, expr in join_keys.items()])
    )
    conditions = [
        F.col(key_col)[key].eqNullSafe(F.col(entry_col)[key]) for key in join_keys
    ]
    joined = keyed.join(
        lookup.select(F.struct("*").alias(entry_col)), conditions, "left"
    )
    return joined.withColumns(build_columns(F.col(entry_col))).drop(key_col, entry_col)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans within each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Join on a key and a condition, returning each pair of rows as the structs ``a`` and ``b``.

    Comparisons grow quadratically with the rows per key, which Spark's skew handling does not
    detect. Keys with many right-side rows are therefore salted into a grid of tiles spread across
    tasks. The condition is evaluated inside the join, so failing pairs are never materialized.
    """
    skewed_keys = materialize_with_broadcast_hint(
        right.groupBy(key)
        .agg(F.ceil(F.count("*") / _TILE_ROWS).alias("side"))
        .where("side > 1")
    )
    grid_size = F.coalesce("side", F.lit(1))

    def assign_tiles(
        df: DataFrame, alias: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        row = F.struct(*df.drop(key).columns)
        return df.join(skewed_keys, key, "left").select(
            key,
            row.alias(alias),
            F.pmod(F.xxhash64(row), grid_size).alias(salt_col),
            F.explode(index_array(grid_size)).alias(replica_col),
        )

    pairs = assign_tiles(left, "a", "row", "column").join(
        assign_tiles(right, "b", "column", "row"), [key, "row", "column"]
    )
    return pairs.where(condition).select("a", "b")


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, in Arrow batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ARROW_BATCH_ROWS):
                columns = batch.slice(start, _ARROW_BATCH_ROWS).columns
                yield from zip(*[column.to_pylist() for column in columns])

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while chunk := list(islice(results, _ARROW_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, spark_schema)
