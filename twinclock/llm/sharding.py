"""Shard documents into contiguous ranges of a Hilbert curve over their metadata.

Consecutive cells on the curve are close in every dimension. Each range therefore covers a
compact region, so a filter on any dimension can skip most files using min/max statistics.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from twinclock.llm.expressions import constant_array, let
from twinclock.llm.frames import unique_column_name
from twinclock.llm.ranks import with_rank, with_running_sum

MAX_DIMENSIONS = 5
# Numeric dimensions sort numerically; all other types sort as strings.
_DIMENSION_TYPES = ("double", "string")


def _build_hilbert_state_table(num_dims: int) -> list[int]:
    """Build the curve's state transition table (Hamilton, "Compact Hilbert Indices", 2006).

    A state is the corner where the curve enters a cube and the axis along which it exits. Each
    (state, sub-cube) entry packs the next state in the high bits and the sub-cube's position on
    the curve in the low bits.
    """
    num_corners = 1 << num_dims

    def rotate_left(bits: int, shift: int) -> int:
        shift %= num_dims
        return (bits << shift | bits >> num_dims - shift) % num_corners

    def gray_code(position: int) -> int:
        return position ^ position >> 1

    table = [0] * (num_dims * num_corners * num_corners)
    for axis in range(num_dims):
        for entry in range(num_corners):
            for position in range(num_corners):
                odd = (position - 1) | 1
                inner_entry = gray_code(odd - 1) if position else 0
                inner_axis = (odd ^ odd + 1).bit_length() - 1 if position else 0
                subcube = entry ^ rotate_left(gray_code(position), axis + 1)
                next_state = (axis + inner_axis + 1) % num_dims * num_corners
                next_state += entry ^ rotate_left(inner_entry, axis + 1)
                table[(axis * num_corners + entry) * num_corners + subcube] = (
                    next_state * num_corners + position
                )
    return table


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a cell whose coordinates have ``bits`` bits each."""
    if not 0 < len(coords) <= MAX_DIMENSIONS or not 0 < bits <= 12:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions of 1 to 12 bits"
        )
    num_corners = 1 << len(coords)
    table = constant_array(_build_hilbert_state_table(len(coords)), "int")

    def encode(point: Column) -> Column:
        def encode_level(acc: Column, mask: Column) -> Column:
            axis_bits = [
                (point[axis].bitwiseAND(mask) > 0).cast("int")
                for axis in range(len(coords))
            ]
            transition = table[
                acc["state"] + sum(bit * 2**axis for axis, bit in enumerate(axis_bits))
            ]
            index = acc["index"] * num_corners + transition % num_corners
            return F.struct(
                transition.bitwiseAND(-num_corners).alias("state"), index.alias("index")
            )

        initial = F.struct(
            F.lit(0).alias("state"), F.lit(0).cast("long").alias("index")
        )
        return F.aggregate(
            _descending_bit_masks(bits), initial, encode_level, lambda acc: acc["index"]
        )

    return let(F.array(*coords), encode)


def _descending_bit_masks(bits: int) -> Column:
    return constant_array([1 << bit for bit in reversed(range(bits))], "int")


def _quantize_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Bucket each dimension by quantile so that skewed data does not waste cells."""
    dtypes = [
        "double" if isinstance(docs.schema[name].dataType, NumericType) else "string"
        for name in dimensions
    ]
    values = [F.col(name).cast(dtype) for name, dtype in zip(dimensions, dtypes)]
    entries = [
        F.struct(
            F.lit(axis).alias("axis"),
            *[
                F.lit(value if dtype == target else None).cast(target).alias(target)
                for target in _DIMENSION_TYPES
            ],
        )
        for axis, (value, dtype) in enumerate(zip(values, dtypes))
    ]
    counts = (
        docs.select(F.inline(F.array(*entries)))
        .groupBy("axis", *_DIMENSION_TYPES)
        .count()
    )
    count = F.col("count")
    cumulative_count = F.col("through")
    counts, total_count = with_running_sum(
        counts, ["axis", *_DIMENSION_TYPES], count, "through"
    )
    # Each axis counts every row once, so the modulo removes the counts of earlier axes.
    num_rows = max(total_count // len(dimensions), 1)
    cell = F.floor(
        (cumulative_count - count / 2) % num_rows / num_rows * 2**bits
    ).alias("cell")
    occupied_cells = counts.select("axis", cell, *_DIMENSION_TYPES).groupBy(
        "axis", "cell"
    )
    occupied_cells = occupied_cells.agg(
        *[F.min(dtype).alias(dtype) for dtype in _DIMENSION_TYPES]
    )
    lower_bounds = {
        (row["axis"], row["cell"]): row[dtypes[row["axis"]]]
        for row in occupied_cells.collect()
    }

    def binary_search_cell(axis: int) -> Column:
        bounds_desc = [
            lower_bounds.get((axis, cell)) for cell in reversed(range(2**bits))
        ]
        filled = accumulate(
            bounds_desc, lambda acc, bound: acc if bound is None else bound
        )
        bounds = constant_array(list(filled)[::-1], dtypes[axis])
        return F.aggregate(
            _descending_bit_masks(bits),
            F.lit(0),
            lambda low, bit: F.when(
                bounds[low + bit] <= values[axis], low + bit
            ).otherwise(low),
        )

    return [binary_search_cell(axis) for axis in range(len(dimensions))]


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` columns.

    Rows are sorted by Hilbert index and split into shards whose sizes differ by at most one row.
    ``slot`` is the zero-based row number within a shard. Ties are broken by ``doc_id``, so a dense
    cell can span shards; duplicate rows get consecutive positions. Nulls map to the lowest cell of
    their dimension. With fewer rows than shards, some shards are empty.

    The sort takes one range shuffle. Only cell bounds and per-partition counts reach the driver.
    """
    if shards < 1:
        raise ValueError("there must be a shard")
    index = hilbert_index(_quantize_dimensions(docs, dimensions, bits), bits)
    rank_col = unique_column_name(docs, "place")
    order_by = ["curve_index", "doc_id", *dimensions]
    ranked_df, total_count = with_rank(
        docs.withColumn("curve_index", index), order_by, rank_col
    )
    rank = F.col(rank_col)
    num_rows = F.lit(max(total_count, 1)).cast("long")
    shard = F.call_function("div", rank * shards, num_rows)
    shard_start = F.call_function("div", shard * num_rows + (shards - 1), F.lit(shards))
    return ranked_df.withColumns(
        {"shard": shard.cast("int"), "slot": rank - shard_start}
    ).drop(rank_col)


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard, with a contiguous curve range per file."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each shard's row count and per-dimension ``min`` and ``max`` for data skipping."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)
