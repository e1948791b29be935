"""Plain Parquet tables, partitioned by hour and clustered, with crash-safe updates.

A table's folder contains only its current rows, so any tool can read it. Spark's built-in overwrite
modes delete before they write, so a job that fails in between loses data. Here new files are
staged, a commit log entry records the change, and only then are the files swapped::

    <out>/<table>/hour=2026030314/part-*.parquet
    <out>/_pending/<table>/<write id>/    staged files waiting to be swapped in
    <out>/_commits/<table>/7.json         the commit log entry for version 7
    <out>/_retired/<table>/7/             the files replaced by that commit

A job that fails before writing the log entry leaves the table unchanged. If it fails afterwards,
the next job to open the table completes the swap. A table supports only one writer at a time.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinclock.columns import TIME
from twinclock.counted import expand_first_chunks, expand_remaining_chunks
from twinclock.functions.time import during, floor_to, int_div
from twinclock.session import bounded_tasks
from twinclock.settings import ALL_TIME, HOUR, MINUTE, Period, instant, merge_periods
from twinclock.sources.files import DataFile, Folder
from twinclock.sources.footers import read_with_schema
from twinclock.sources.schemas import validate_schema
from twinclock.sources.sinks import (
    COMPRESSED_PARQUET_OPTIONS,
    WriteDistribution,
    hour_partition_value,
)

_APPEND_GROUP_COLUMN = "append_lot"


@dataclass(frozen=True)
class TableLayout:
    """The storage layout of a table.

    Attributes:
        name: the table's folder within an output folder.
        schema: the table schema.
        cluster_by: the clustering columns. Rows are sorted by these, and then by time.
        time: the timestamp column used for hourly partitioning, or None if unpartitioned.
        slot: the partition duration. Frequently updated tables use sub-hour partitions.
        counted: whether input rows carry a duplicate count and are expanded on write.
        dealing: how rows are distributed across files on write.
    """

    name: str
    schema: StructType
    cluster_by: Sequence[str]
    time: str | None = TIME
    slot: int = HOUR
    counted: bool = False
    dealing: WriteDistribution = WriteDistribution.RANGES

    def __post_init__(self) -> None:
        if self.slot % MINUTE or HOUR % self.slot:
            raise ValueError(
                "a slot must be a whole number of minutes that divides the hour"
            )

    def at(self, spark: SparkSession, out_dir: str) -> "Table":
        return Table(spark, out_dir, self)

    @property
    def levels(self) -> list[str]:
        """The names of the partition columns."""
        return ["hour", "minute"][: 0 if self.time is None else 1 + (self.slot < HOUR)]

    @property
    def order(self) -> list[str]:
        """The columns used to distribute rows across files and sort within each file."""
        return [*self.levels, *self.cluster_by, *filter(None, [self.time])]

    def partition_columns(self) -> dict[str, Column]:
        if self.time is None:
            return {}
        offset_in_hour = F.pmod(
            floor_to(F.unix_micros(self.time), self.slot), F.lit(HOUR)
        )
        return dict(
            zip(
                self.levels,
                [hour_partition_value(self.time), int_div(offset_in_hour, MINUTE)],
            )
        )

    def span(self, partition: str) -> Period:
        """Return the period covered by an hourly or sub-hour partition path."""
        values = dict(
            segment.split("=") for segment in partition.split("/") if "=" in segment
        )
        start = instant(datetime.strptime(values["hour"].zfill(10), "%Y%m%d%H"))
        start += int(values.get("minute", 0)) * MINUTE
        return Period(start, start + (self.slot if "minute" in values else HOUR))


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    pending: str | None = None
    retired: Sequence[str] = ()
    sources: Sequence[DataFile] = ()
    marks: dict = field(default_factory=dict)


def find_occupied_periods(
    df: DataFrame, micros: Column, step: int, origin: int = 0
) -> list[Period]:
    """Return the time buckets that contain at least one row, merged into periods.

    Like a table's partition list, the result grows with the time covered, not with the row count.
    """
    bucket_starts = df.select(floor_to(micros, step, origin)).distinct().collect()
    return merge_periods(Period(start, start + step) for (start,) in bucket_starts)


class Table:
    """A stored table. Each append or replacement is one commit and rewrites only affected files.

    A commit can set *marks*: small JSON metadata values committed atomically with its rows. Jobs
    use them after a restart to determine what they have already written. As with any Parquet
    folder, a DataFrame read before rows were replaced is stale and must be read again.
    """

    def __init__(self, spark: SparkSession, out_dir: str, layout: TableLayout) -> None:
        self.spark = spark
        self.layout = layout
        self._store = Folder(spark, out_dir)
        self.path = f"{self._store.path}/{layout.name}"

    @property
    def version(self) -> int:
        """The number of commits so far, found by binary search since versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._store.exists(self._note(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def settle(self) -> bool:
        """Complete any interrupted commit and return whether the table exists."""
        return self._latest().version > 0

    def mark(self, name: str, default=None):
        return self._latest().marks.get(name, default)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all rows, or those in ``period``, scanning only the partitions it overlaps."""
        if period is None:
            return self._scan([""] if self.settle() else [])
        return self.read_around([period]).where(during(period, self.layout.time))

    def read_around(self, periods: Iterable[Period]) -> DataFrame:
        """Read every partition that overlaps ``periods``, including rows outside those periods."""
        return self._scan(
            self._partitions(self.layout.name, periods) if self.settle() else []
        )

    def files(self, periods: Iterable[Period] = (ALL_TIME,)) -> list[str]:
        """List the files in partitions that overlap ``periods``, as table-relative paths."""
        return self._files(self.layout.name, periods) if self.settle() else []

    def hours(self) -> list[Period]:
        return list(map(self.layout.span, self._store.children(self.layout.name)))

    def slots_of(self, df: DataFrame) -> list[Period]:
        """Return the periods covered by the partitions that the rows of ``df`` belong to."""
        return find_occupied_periods(
            df, F.unix_micros(self.layout.time), self.layout.slot
        )

    def unseen(self, files: Iterable[DataFile]) -> list[DataFile]:
        """Return files that no append recorded as a source. Raise if a loaded file has changed."""
        commits = map(self._read_note, range(1, self.version + 1))
        loaded = {
            source[0]: DataFile(*source)
            for commit in commits
            for source in commit.sources
        }
        for file in files:
            if loaded.get(file.path, file) != file:
                raise ValueError(
                    f"{file.path} has changed since it was loaded into {self.path}"
                )
        return [file for file in files if file.path not in loaded]

    def append(
        self,
        df: DataFrame,
        marks: Mapping | None = None,
        sources: Sequence[DataFile] = (),
    ) -> None:
        self._commit(self._latest(), (), partial(self._write, df), marks, sources)

    def append_lots(
        self, df: DataFrame, lot: Column, marks: Mapping | None = None
    ) -> None:
        """Commit one append per value of ``lot``, an integer group ID derived from a row's columns.

        All groups are computed and written in a single pass. The last append sets the marks.
        """
        pending_dir = self._written_aside(partial(self._write, df, lot=lot))
        groups = self._store.children(pending_dir) or [f"{_APPEND_GROUP_COLUMN}=0"]
        for group in groups[1:]:
            self._name_apart(f"{pending_dir}/{group}")
        for group in groups:
            self._publish(
                self._latest(),
                (),
                f"{pending_dir}/{group}",
                marks if group == groups[-1] else {},
            )

    def replace_all(self, df: DataFrame, marks: Mapping | None = None) -> None:
        self.replace_files(self.files(), partial(self._write, df), marks)

    def replace_files(
        self,
        files: Sequence[str],
        write: Callable[[str], None],
        marks: Mapping | None = None,
    ) -> None:
        """Replace ``files`` with the partitions that ``write`` creates in a new staging folder."""
        self._commit(self._latest(), files, write, marks)

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        periods: Sequence[Period] = (ALL_TIME,),
        marks: Mapping | None = None,
    ) -> None:
        """Replace the stored rows matching ``condition``, which must never be null, with ``df``.

        Partitions outside ``periods`` are neither read nor modified.
        """

        def filter_rows(stored_df: DataFrame, keep_matches: bool) -> DataFrame:
            return stored_df.where(condition if keep_matches else ~condition)

        self._replace(filter_rows, df, periods, marks)

    def replace_period(
        self, period: Period, df: DataFrame, marks: Mapping | None = None
    ) -> None:
        """Overwrite ``period`` with the rows of ``df`` that fall within it."""
        in_period = during(period, self.layout.time)
        self.replace_where(in_period, df.where(in_period), [period], marks)

    def replace_groups(
        self,
        groups_df: DataFrame,
        df: DataFrame,
        periods: Sequence[Period] = (ALL_TIME,),
        marks: Mapping | None = None,
    ) -> None:
        """Replace the stored rows whose keys match a row of ``groups_df`` with ``df``.

        A group with no new rows is deleted. Rows before the first of the ``periods`` or after the
        last are retained, and partitions outside them are neither read nor modified.
        """
        keys_df = groups_df.toDF(*[f"_{name}" for name in groups_df.columns])
        join_conditions = [
            F.col(name) == F.col(f"_{name}") for name in groups_df.columns
        ]
        if self.layout.time and periods:
            join_conditions.append(
                during(Period(min(periods).start, max(periods).end), self.layout.time)
            )

        def filter_rows(stored_df: DataFrame, keep_matches: bool) -> DataFrame:
            return stored_df.join(
                keys_df, join_conditions, "left_semi" if keep_matches else "left_anti"
            )

        self._replace(filter_rows, df, periods, marks)

    def compact(self, max_writes: int = 1) -> None:
        """Compact the partitions that contain files from more than ``max_writes`` writes."""
        files_to_compact = []
        for _, partition_files in groupby(self.files(), posixpath.dirname):
            files = list(partition_files)
            # Spark names its files part-<task>-<write id>.
            if (
                len({posixpath.basename(file).split("-")[2] for file in files})
                > max_writes
            ):
                files_to_compact += files
        if files_to_compact:
            self.replace_files(
                files_to_compact, partial(self._write, self._scan(files_to_compact))
            )

    def _note(self, version: int) -> str:
        return f"_commits/{self.layout.name}/{version}.json"

    def _read_note(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._store.read_text(self._note(version))))

    def _latest(self) -> _Commit:
        version = self.version
        if not version:
            return _Commit()
        commit = self._read_note(version)
        validate_schema(
            StructType.fromJson(commit.schema), self.layout.schema, self.path
        )
        if self._store.exists(commit.pending):
            self._swap(commit)
        return commit

    def _partitions(
        self, folder: str, periods: Iterable[Period] = (ALL_TIME,)
    ) -> list[str]:
        merged_periods, partitions = merge_periods(periods), [""]
        for _ in self.layout.levels:
            children = [
                f"{path}/{name}"
                for path in partitions
                for name in self._store.children(folder + path)
            ]
            partitions = [
                path
                for path in children
                if any(map(self.layout.span(path).overlaps, merged_periods))
            ]
        return partitions

    def _files(self, folder: str, periods: Iterable[Period] = (ALL_TIME,)) -> list[str]:
        partitions = self._partitions(folder, periods)
        return [
            f"{path}/{name}"
            for path in partitions
            for name in self._store.children(folder + path)
        ]

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        return read_with_schema(
            self.spark,
            [self.path + path for path in relative_paths],
            self.layout.schema,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        validate_schema(df.schema, self.layout.schema, f"rows for {self.layout.name}")
        return df.select(*self.layout.schema.names)

    def _replace(
        self,
        filter_rows: Callable[[DataFrame, bool], DataFrame],
        df: DataFrame,
        periods: Sequence[Period],
        marks: Mapping | None,
    ) -> None:
        """Rewrite files with matching rows. ``filter_rows`` selects the matches or non-matches."""
        base_commit, replaced_files = self._latest(), []
        if candidate_files := self._files(self.layout.name, periods):
            stored_df = self.read_around(periods).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            relative_path = F.substring_index(
                "_file", "/", -1 - len(self.layout.levels)
            )
            with bounded_tasks(self.spark):
                path_rows = (
                    filter_rows(stored_df, True)
                    .select(relative_path)
                    .distinct()
                    .collect()
                )
            matched_files = {f"/{path}" for (path,) in path_rows}
            replaced_files = [file for file in candidate_files if file in matched_files]
        if replaced_files:
            df = self._conform(df).unionByName(
                filter_rows(self._scan(replaced_files), False)
            )
        self._commit(base_commit, replaced_files, partial(self._write, df), marks)

    def _write(self, df: DataFrame, folder: str, lot: Column | None = None) -> None:
        group_cols = {} if lot is None else {_APPEND_GROUP_COLUMN: lot}
        partition_cols = self.layout.partition_columns()
        sort_cols = [*group_cols, *self.layout.order]

        def append_files(output_df: DataFrame) -> None:
            writer = output_df.sortWithinPartitions(*sort_cols).write.options(
                **COMPRESSED_PARQUET_OPTIONS
            )
            writer.parquet(folder, "append", [*group_cols, *partition_cols])

        df = self._conform(df).withColumns(group_cols | partition_cols)
        partitioned_df = self.layout.dealing.deal(
            df, [*partition_cols, *self.layout.cluster_by], sort_cols
        )
        if not self.layout.counted:
            return append_files(partitioned_df)
        append_files(expand_first_chunks(partitioned_df))
        written_df = read_with_schema(self.spark, [folder], self.layout.schema)
        remaining_df = expand_remaining_chunks(written_df.withColumns(group_cols))
        if remaining_df is not None:
            append_files(remaining_df.withColumns(partition_cols))

    def _commit(
        self,
        base_commit: _Commit,
        replaced_files: Sequence[str],
        write: Callable[[str], None],
        marks: Mapping | None,
        sources: Sequence[DataFile] = (),
    ) -> None:
        self._publish(
            base_commit, replaced_files, self._written_aside(write), marks, sources
        )

    def _written_aside(self, write: Callable[[str], None]) -> str:
        pending_dir = f"_pending/{self.layout.name}/{uuid.uuid4().hex}"
        with bounded_tasks(self.spark):
            write(f"{self._store.path}/{pending_dir}")
        return pending_dir

    def _name_apart(self, folder: str) -> None:
        """Rename staged files with a unique write ID, as Spark reuses file names across folders."""
        write_id = uuid.uuid4().hex
        for file in self._files(folder):
            partition, name = posixpath.split(folder + file)
            prefix, task_id, _, suffix = name.split("-", 3)
            self._store.move(
                folder + file, f"{partition}/{prefix}-{task_id}-{write_id}-{suffix}"
            )

    def _publish(
        self,
        base_commit: _Commit,
        replaced_files: Sequence[str],
        pending_dir: str,
        marks: Mapping | None,
        sources: Sequence[DataFile] = (),
    ) -> None:
        if not self._store.children(pending_dir) and self._files(
            self.layout.name
        ) == list(replaced_files):
            # Write a zero-row file so that readers can still infer the schema of an empty table.
            partition = "/".join(
                ["hour=1970010100", "minute=0"][: len(self.layout.levels)]
            )
            self._scan([]).write.parquet(
                f"{self._store.path}/{pending_dir}/{partition}", "append"
            )
        marks = {**base_commit.marks, **(marks or {})}
        schema = self.layout.schema.jsonValue()
        commit = _Commit(
            base_commit.version + 1, schema, pending_dir, replaced_files, sources, marks
        )
        self._store.publish_text(self._note(commit.version), json.dumps(asdict(commit)))
        self._swap(commit)

    def _swap(self, commit: _Commit) -> None:
        """Apply or resume a commit's file moves. The emptied pending folder is moved last."""
        name = self.layout.name
        retired_dir = f"_retired/{name}/{commit.version}"
        self._store.move_files(name, retired_dir, commit.retired)
        self._store.move_files(commit.pending, name, self._files(commit.pending))
        self._store.move_files(commit.pending, f"{retired_dir}/_pending", [""])
