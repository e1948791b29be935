"""Compact frequently appended tables into evenly sized files with ordered key ranges.

Each write clusters only its own rows, so after many appends every file in an hourly partition spans
all keys and data skipping stops working. For a target of T rows per file, a partition is
*compacted* if its files' key ranges overlap only at their boundaries, no file exceeds 2T rows, and
it has at most 2 * ceil(rows / T) files.
"""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinclock.functions.time import floor_time, int_div
from twinclock.session import run_concurrently
from twinclock.settings import ALL_TIME, HOUR, Period
from twinclock.sources.sinks import COMPRESSED_PARQUET_OPTIONS, range_partition
from twinclock.sources.tables import Table

FILES_PER_TABLE = 16
MIN_FILE_ROWS = 500
# Hours rewritten concurrently and committed together. This limits the work lost to an interruption.
HOURS_PER_STEP = 24

# Partition directories are swapped in whole and must contain only data files.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def default_file_rows(table: Table) -> int:
    """Return a rows-per-file target giving about 16 files. Set one explicitly for large tables."""
    return max(-(-table.read().count() // FILES_PER_TABLE), MIN_FILE_ROWS)


def list_file_ranges(
    table: Table, cluster_by: Sequence[str] | None = None, period: Period = ALL_TIME
) -> DataFrame:
    """List each non-empty file with its hour, rank by key within that hour, row count and key range.

    ``first_key`` and ``last_key`` are structs of the clustering columns, compared with nulls first.
    Only the clustering and time columns are read.
    """
    return _read_key_ranges(table, cluster_by or table.layout.cluster_by, [period])


def _read_key_ranges(
    table: Table, cluster_by: Sequence[str], periods: Iterable[Period]
) -> DataFrame:
    key = F.struct(*cluster_by)
    hour = floor_time(HOUR, table.layout.time).alias("hour_start")
    range_cols = "first_key", "last_key"
    window = Window.partitionBy("hour_start").orderBy(*range_cols, "row_count", "file")
    return (
        table.read_around(periods)
        # Keys repeat within a file, and grouping by them is much cheaper than comparing structs.
        .groupBy(F.col("_metadata.file_path").alias("file"), hour, key.alias("key"))
        .count()
        .groupBy("file", "hour_start")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("key").alias("first_key"),
            F.max("key").alias("last_key"),
        )
        .withColumn("file_number", F.row_number().over(window))
    )


def untidy_hours(files: DataFrame, file_rows: int) -> dict[Period, int]:
    """Map each hour needing compaction to its target file count, given ``list_file_ranges`` output."""
    prev_last_key = F.lag("last_key").over(
        Window.partitionBy("hour_start").orderBy("file_number")
    )
    needs_rewrite = (prev_last_key > F.col("first_key")) | (
        F.col("row_count") > 2 * file_rows
    )
    target_files = int_div(F.sum("row_count") + (file_rows - 1), file_rows)
    hourly_stats = (
        files.withColumn("is_bad", needs_rewrite)
        .groupBy(F.unix_micros("hour_start"))
        .agg(
            target_files,
            (F.bool_or("is_bad") | (F.count("*") > 2 * target_files)).alias(
                "is_untidy"
            ),
        )
    )
    pending_hours = sorted(hourly_stats.where("is_untidy").collect())
    return {
        Period(start, start + HOUR): num_files for start, num_files, _ in pending_hours
    }


def _find_hours_to_compact(
    table: Table, file_rows: int, cluster_by: Sequence[str], period: Period
) -> dict[Period, int]:
    """Find hours as ``untidy_hours`` does, skipping the key scan for hours with too many files."""
    hourly = table.read_around([period]).groupBy(
        F.unix_micros(floor_time(HOUR, table.layout.time))
    )
    hourly_stats = hourly.agg(
        F.count("*"), F.count_if(F.col("_metadata.row_index") == 0)
    )
    target_files_by_hour, hours_to_scan = {}, []
    for start, num_rows, num_files in hourly_stats.collect():
        hour = Period(start, start + HOUR)
        target_files = -(-num_rows // file_rows)
        if num_files > 2 * target_files:
            target_files_by_hour[hour] = target_files
        else:
            hours_to_scan.append(hour)
    if hours_to_scan:
        target_files_by_hour |= untidy_hours(
            _read_key_ranges(table, cluster_by, hours_to_scan), file_rows
        )
    return target_files_by_hour


def _rewrite_hours(
    table: Table,
    order: Sequence[str],
    target_files_by_hour: Mapping[Period, int],
    file_rows: int,
) -> None:
    # Salt by source file and row index so that even identical rows can be split across partitions.
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    files = table.files(target_files_by_hour)
    partition_dirs = {
        table.layout.span(path): path for path in set(map(posixpath.dirname, files))
    }

    def write_hour(output_dir: str, hour: Period) -> None:
        num_files = target_files_by_hour[hour]
        partitioned = range_partition(
            table.read_around([hour]), order, num_files, salt, num_files * file_rows
        )
        # Range boundaries are sampled, so cap rows per file in case the partitions are uneven.
        options = {
            **COMPRESSED_PARQUET_OPTIONS,
            **_NO_SUCCESS_MARKER_OPTIONS,
            "maxRecordsPerFile": 2 * file_rows,
        }
        writer = partitioned.sortWithinPartitions(*order).write.options(**options)
        writer.parquet(output_dir + partition_dirs[hour])

    def write_all_hours(output_dir: str) -> None:
        run_concurrently(
            table.spark, partial(write_hour, output_dir), target_files_by_hour
        )

    table.replace_files(files, write_all_hours)


def compact(
    table: Table,
    file_rows: int,
    cluster_by: Sequence[str] | None = None,
    period: Period = ALL_TIME,
) -> list[Period]:
    """Compact the hourly partitions that overlap ``period`` and return the hours rewritten.

    Stored rows are rewritten unchanged, and an up-to-date table stays up to date. Already compacted
    partitions are skipped, so an interrupted compaction can safely be rerun.

    Args:
        file_rows: target number of rows per file.
        cluster_by: clustering columns. Defaults to those of the table layout.
    """
    if file_rows < 1 or table.layout.levels != ["hour"]:
        raise ValueError("compaction needs an hourly table and a positive target")
    cluster_by = cluster_by or table.layout.cluster_by
    sort_cols = list(dict.fromkeys([*cluster_by, table.layout.time]))
    pending_hours = sorted(
        _find_hours_to_compact(table, file_rows, cluster_by, period).items()
    )
    for start in range(0, len(pending_hours), HOURS_PER_STEP):
        _rewrite_hours(
            table,
            sort_cols,
            dict(pending_hours[start : start + HOURS_PER_STEP]),
            file_rows,
        )
    return [hour for hour, _ in pending_hours]
