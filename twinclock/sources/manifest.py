"""Input table manifests, which cache the row count and time bounds of each file seen so far.

A manifest lets a job skip files without opening them and saves later jobs from rereading footers.
It is stored in the output directory as JSON Lines, split by the input's partition date, so that a
job loads only the days it lists::

    <out>/_manifests/<input>/<day>/<write id>.json

Entries are keyed by path, size and modification time. The manifest is append-only, and any deleted
entries are recomputed on demand.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple
from datetime import timedelta
from functools import lru_cache
from threading import Lock

from pyspark.sql import SparkSession

from twinclock.settings import ALL_TIME, EPOCH, Period
from twinclock.sources.files import DataFile, Folder
from twinclock.sources.footers import FileStats, collect_file_stats
from twinclock.sources.partitions import infer_partition_period
from twinclock.sources.schemas import INPUT_SCHEMAS


@lru_cache(maxsize=32)
def _collect_input_stats(
    spark: SparkSession, name: str, files: tuple[DataFile, ...]
) -> dict[DataFile, FileStats]:
    return collect_file_stats(spark, files, INPUT_SCHEMAS[name])


def _serialize_entry(file: DataFile, stats: FileStats) -> str:
    return json.dumps(file._asdict() | stats._asdict(), default=astuple) + "\n"


def _parse_entry(line: str) -> tuple[DataFile, FileStats]:
    path, size, modified, row_count, *time_bounds = json.loads(line).values()
    periods = [bounds and Period(*bounds) for bounds in time_bounds]
    return DataFile(path, size, modified), FileStats(row_count, *periods)


class Manifest:
    """File statistics for one input table. Without a ``store``, they are kept in memory only."""

    def __init__(self, spark: SparkSession, name: str, store: Folder | None) -> None:
        self._spark = spark
        self._name = name
        self._store = store
        self._facts: dict[DataFile, FileStats] = {}
        self._loaded: set[str] = set()
        self._unsaved: list[DataFile] = []
        self._lock = Lock()

    def facts(self, files: Sequence[DataFile]) -> dict[DataFile, FileStats]:
        """Return the statistics for each file, validating the schema of any new file."""
        with self._lock:
            if self._store:
                self._load(
                    {self._shelf(file) for file in files if file not in self._facts}
                )
            if new_files := tuple(file for file in files if file not in self._facts):
                self._facts |= _collect_input_stats(self._spark, self._name, new_files)
                self._unsaved += new_files
            return {file: self._facts[file] for file in files}

    def save(self) -> None:
        """Append entries for newly discovered files to the stored manifest."""
        with self._lock:
            lines_by_partition = defaultdict(list)
            for file in self._unsaved:
                lines_by_partition[self._shelf(file)].append(
                    _serialize_entry(file, self._facts[file])
                )
            for partition_dir, lines in lines_by_partition.items():
                self._store.publish_text(
                    f"{partition_dir}/{uuid.uuid4().hex}.json", "".join(lines)
                )
            self._unsaved = []

    def _shelf(self, file: DataFile) -> str:
        period = infer_partition_period(
            file.path.partition(f"/{self._name}.parquet/")[2]
        )
        day = (
            "undated"
            if period == ALL_TIME
            else (EPOCH + timedelta(microseconds=period.start)).date()
        )
        return f"_manifests/{self._name}/{day}"

    def _load(self, partition_dirs: set[str]) -> None:
        for partition_dir in partition_dirs - self._loaded:
            for filename in self._store.children(partition_dir):
                if filename.endswith(".json"):
                    lines = self._store.read_text(
                        f"{partition_dir}/{filename}"
                    ).splitlines()
                    self._facts.update(map(_parse_entry, lines))
        self._loaded |= partition_dirs
