"""Plain Parquet sinks, partitioned by hour, with each file covering a range of the clustering keys.

Time filters can therefore prune partitions, and filters on a leading key can skip whole files.
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import TIME
from twinclock.functions.time import floor_to, int_div
from twinclock.session import bounded_tasks
from twinclock.settings import DAY, HOUR

# Clustered timestamps and counters increase in small steps, which suits Parquet v2 delta encoding.
COMPRESSED_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Range boundaries are chosen from a sample. Its size only affects how balanced the ranges are.
SAMPLE_SIZE_PER_RANGE = 300
MAX_SAMPLE_SIZE = 300_000

_TIE, _PLACE, _RANGE = "_tie", "_place", "_range"


def hour_partition_value(time_col: str = TIME) -> Column:
    """Return the UTC hour of a timestamp as an integer partition value, such as 2026030314."""
    micros = F.unix_micros(time_col)
    date = F.date_from_unix_date(int_div(floor_to(micros, DAY), DAY).cast("int"))
    date_key = (
        F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )
    return date_key * 100 + int_div(F.pmod(micros, F.lit(DAY)), HOUR)


def _repartition_by_sampled_keys(
    df: DataFrame, sort_cols: Sequence[str], num_ranges: int, row_count: int
) -> DataFrame:
    """Repartition like ``repartitionByRange``, but read only the sort columns when sampling."""
    fraction = (
        min(SAMPLE_SIZE_PER_RANGE * num_ranges, MAX_SAMPLE_SIZE, row_count) / row_count
    )
    sample_df = df.select(*sort_cols).sample(fraction=fraction, seed=0)
    sorted_keys_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias(_PLACE)
    )

    def get_lower_bound(range_id: Column) -> Column:
        return F.get(
            _PLACE,
            int_div(range_id.cast("long") * F.size(_PLACE), num_ranges).cast("int"),
        )

    bounds = sorted_keys_df.select(
        F.transform(F.sequence(F.lit(0), F.lit(num_ranges - 1)), get_lower_bound)
    ).scalar()
    assigned_df = df.withColumns({_PLACE: F.struct(*sort_cols), _RANGE: F.lit(0)})
    # Binary search for the last range whose lower bound is at most the row's sort key.
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = F.col(_RANGE) + (1 << bit)
        meets_bound = F.get(bounds, candidate_id) <= F.col(_PLACE)
        assigned_df = assigned_df.withColumn(
            _RANGE, F.when(meets_bound, candidate_id).otherwise(F.col(_RANGE))
        )
    return assigned_df.drop(_PLACE).repartitionById(num_ranges, _RANGE).drop(_RANGE)


def range_partition(
    df: DataFrame,
    sort_cols: Sequence[str],
    num_ranges: int | None = None,
    tiebreaker: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Range-partition by ``sort_cols`` into roughly equal partitions, without sorting within them.

    A skewed key can span several ranges, since it is split by the remaining sort columns and then
    by ``tiebreaker``, which separates even exact duplicates and defaults to the input partition ID.
    Without ``num_ranges``, Spark coalesces adjacent ranges up to its advisory partition size. With
    it and an approximate ``row_count``, the non-sort columns are read once instead of twice.
    """
    keyed_df = df.withColumn(
        _TIE, F.spark_partition_id() if tiebreaker is None else tiebreaker
    )
    if num_ranges and row_count:
        return _repartition_by_sampled_keys(
            keyed_df, [*sort_cols, _TIE], num_ranges, row_count
        ).drop(_TIE)
    return keyed_df.repartitionByRange(
        *filter(None, [num_ranges]), *sort_cols, _TIE
    ).drop(_TIE)


class WriteDistribution(Enum):
    """Strategy for distributing rows across write tasks."""

    # Range partitioning by key. Computing the boundaries takes an extra pass over the data.
    RANGES = auto()
    # Hash partitioning by key. Avoids that pass, but produces files with overlapping key ranges.
    HASH = auto()
    # No shuffle, because the input is already range-partitioned.
    IN_PLACE = auto()

    def deal(
        self, df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        if self is WriteDistribution.RANGES:
            return range_partition(df, sort_cols)
        # Unlike repartition, rebalance lets Spark split a skewed key across many tasks.
        return df.hint("rebalance", *keys) if self is WriteDistribution.HASH else df


def append_hourly(
    df: DataFrame, path: str, cluster_by: Sequence[str], time_col: str = TIME
) -> None:
    """Append rows to any Parquet folder as new clustered files, partitioned by hour.

    This is a plain Spark append with no commit log, so calling it again duplicates the rows. A feed
    written this way supports partition pruning on read.
    """
    sort_cols = ["hour", *cluster_by, time_col]
    partitioned_df = range_partition(
        df.withColumn("hour", hour_partition_value(time_col)), sort_cols
    )
    with bounded_tasks(df.sparkSession):
        writer = partitioned_df.sortWithinPartitions(*sort_cols).write.options(
            **COMPRESSED_PARQUET_OPTIONS
        )
        writer.parquet(path, "append", "hour")
