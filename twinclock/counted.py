"""Counted DataFrames, which represent duplicate rows as one row with a ``copies`` count.

The feeds contain duplicate ticks, and every join multiplies them: c copies of one Binance tick
produce c^2 clock comparison rows and c^5 scored pairs. To avoid this fan-out, duplicates are
collapsed before the first join, joins multiply the counts, and reports sum them. Rows are only
expanded again when a table is written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"

_RIGHT_COPIES = "_factor"
# Duplicates are expanded in chunks of this many rows.
_CHUNK_ROWS = 1 << 15


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(COPIES))


def as_right_side(counted_df: DataFrame) -> DataFrame:
    """Rename the count column on the right side of a join, for use with ``multiply_counts``."""
    return counted_df.withColumnRenamed(COPIES, _RIGHT_COPIES)


def multiply_counts(joined_df: DataFrame) -> DataFrame:
    """Multiply the left and right counts after a join. An unmatched side counts as 1."""
    product = F.coalesce(COPIES, F.lit(1)) * F.coalesce(_RIGHT_COPIES, F.lit(1))
    return joined_df.withColumn(COPIES, product).drop(_RIGHT_COPIES)


def weighted_count(condition: Column | None = None) -> Column:
    """Count a group's rows, weighted by ``copies`` and optionally filtered by a condition."""
    copies = F.col(COPIES) if condition is None else F.when(condition, F.col(COPIES))
    return F.coalesce(F.sum(copies), F.lit(0))


def weighted_mean(value: Column) -> Column:
    """Return the mean of a group's non-null values, weighted by ``copies``."""
    return F.try_divide(F.sum(value * F.col(COPIES)), weighted_count(value.isNotNull()))


def _expand_chunk(counted_df: DataFrame, start: Column) -> DataFrame:
    copies = F.col(COPIES)
    copy_indices = F.sequence(start, F.least(start + _CHUNK_ROWS, copies) - 1)
    return (
        counted_df.withColumn("_number", F.explode(copy_indices))
        .withColumn(COPIES, F.when(F.col("_number") == 0, copies).otherwise(0))
        .drop("_number")
    )


def expand_first_chunks(counted_df: DataFrame) -> DataFrame:
    """Expand each row into its copies, up to one chunk, without a shuffle.

    The first copy keeps the count and the others get 0, so ``first_copies`` can reverse this
    with just a filter.
    """
    return _expand_chunk(first_copies(counted_df), F.lit(0))


def expand_remaining_chunks(counted_df: DataFrame) -> DataFrame | None:
    """Return the copies ``expand_first_chunks`` omits, evenly partitioned, or None if none remain."""
    skewed_df = counted_df.where(F.col(COPIES) > _CHUNK_ROWS)
    if skewed_df.isEmpty():
        return None
    chunk_starts = F.sequence(F.lit(_CHUNK_ROWS), F.col(COPIES) - 1, F.lit(_CHUNK_ROWS))
    # Without an explicit partition count, AQE would coalesce these few small rows into one task.
    num_partitions = int(
        counted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = skewed_df.withColumn("_start", F.explode(chunk_starts)).repartition(
        num_partitions
    )
    return _expand_chunk(chunks_df, F.col("_start")).drop("_start")


def first_copies(spelled_out: DataFrame) -> DataFrame:
    """Restore a counted DataFrame from expanded rows by keeping the first copy of each."""
    return spelled_out.where(F.col(COPIES) > 0)
