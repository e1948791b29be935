"""Global ranks and running sums, computed without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.llm.expressions import constant_array
from twinclock.llm.frames import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def _sort_with_position(
    df: DataFrame, order_by: Sequence[str], position_col: str
) -> DataFrame:
    """Sort globally and add an increasing position that encodes partition ID and row number."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are resampled on each evaluation, so materialize to keep positions stable.
    return materialize(
        sorted_df.withColumn(position_col, F.monotonically_increasing_id())
    )


def _partition_id(position_col: str) -> Column:
    return F.shiftright(position_col, _ROW_BITS).cast("int")


def _compute_partition_offsets(
    sorted_df: DataFrame, position_col: str, weight: Column
) -> tuple[Column, int]:
    """Return a column with the total weight of all preceding partitions, and the grand total."""
    sums = dict(
        sorted_df.groupBy(_partition_id(position_col)).agg(F.sum(weight)).collect()
    )
    offsets = [
        0,
        *accumulate(
            sums.get(partition, 0) for partition in range(max(sums, default=0) + 1)
        ),
    ]
    return constant_array(offsets, "long")[_partition_id(position_col)], offsets[-1]


def with_rank(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number. Return the DataFrame and its row count."""
    sorted_df = _sort_with_position(df, order_by, output_col)
    offset, count = _compute_partition_offsets(sorted_df, output_col, F.lit(1))
    return (
        sorted_df.withColumn(output_col, offset + F.col(output_col) % 2**_ROW_BITS),
        count,
    )


def with_running_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add an inclusive running sum of a non-null weight. Return the DataFrame and the total."""
    sorted_df = _sort_with_position(df, order_by, output_col)
    offset, total = _compute_partition_offsets(sorted_df, output_col, weight)
    local_sum = F.sum(weight).over(
        Window.partitionBy(_partition_id(output_col)).orderBy(output_col)
    )
    return sorted_df.withColumn(output_col, offset + local_sum), total
