"""Access to the input tables in a data directory, with optional file pruning by time range.

Feeds are pruned in two steps. Partition pruning skips directories outside the period without
listing them. The manifest's time bounds then select the files that overlap the period. Only those
files are scanned, and only they determine whether a stored period is up to date.
"""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from copy import copy
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from twinclock.columns import FEEDS
from twinclock.session import ESTIMATED_ROW_BYTES
from twinclock.settings import ALL_TIME, Period, merge_periods
from twinclock.sources.files import DataFile, Folder, FolderSnapshot
from twinclock.sources.footers import FileStats, read_with_schema
from twinclock.sources.manifest import Manifest
from twinclock.sources.partitions import infer_partition_period
from twinclock.sources.schemas import INPUT_SCHEMAS

# Disable this for feeds that are partitioned by a time other than the UTC event time.
TRUST_FOLDER_NAMES_KEY = "spark.twinclock.trustFolderNames"


def _overlaps_requested_periods(
    bounds: Period | None, requested: Sequence[Period] | None
) -> bool:
    return requested is None or (
        bounds is not None and any(map(bounds.overlaps, requested))
    )


class Feeds:
    """Loads the tables in ``data_dir`` lazily, so a job requires only the ones it reads.

    Directory listings are cached. Files that arrive later are picked up by the next job.

    Args:
        out_dir: directory for the manifests and the input file list of each stored period.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._folder = FolderSnapshot(spark, data_dir)
        self._store = Folder(spark, out_dir) if out_dir else None
        self._manifests = {
            name: Manifest(spark, name, self._store) for name in INPUT_SCHEMAS
        }
        self._events: tuple[Period, ...] | None = None
        self._receptions: tuple[Period, ...] | None = None
        self._chosen: dict[tuple, dict[DataFile, FileStats]] = {}
        self._opened: dict[tuple, DataFrame] = {}

    def during(self, periods: Iterable[Period]) -> "Feeds":
        """Return a view with tick files pruned by event time. Rows are not filtered."""
        view = copy(self)
        view._events = tuple(merge_periods(periods))
        return view

    def received(self, periods: Iterable[Period]) -> "Feeds":
        """Return a view with tick files pruned by reception time, keeping any event-time filter."""
        view = copy(self)
        view._receptions = tuple(merge_periods(periods))
        return view

    def with_whole_messages(self) -> "Feeds":
        """Return a view expanded to include all ticks of the messages in this view.

        A message's ticks can have any event time, so all directories are listed. They share a
        reception time, though, which lets the manifest skip most files.
        """
        reception_periods = [
            stats.receptions for feed in FEEDS for stats in self._facts(feed).values()
        ]
        view = self.received(filter(None, reception_periods))
        view._events = None
        return view

    def files(self, name: str) -> tuple[DataFile, ...]:
        return tuple(self._facts(name))

    def fingerprint(self, name: str) -> str:
        """Return a hash that changes when a file in this view is added, removed or rewritten."""
        return sha256(repr(self.files(name)).encode()).hexdigest()

    def row_count(self, name: str) -> int:
        return sum(stats.rows for stats in self._facts(name).values())

    def sizes(self, name: str) -> dict[DataFile, int]:
        """Estimate the bytes per file as the larger of its on-disk and row-based sizes."""
        file_stats = self._facts(name)
        return {
            file: max(file.size, stats.rows * ESTIMATED_ROW_BYTES)
            for file, stats in file_stats.items()
        }

    def size(self, *names: str) -> int:
        """Return the total of ``sizes`` for the given tables in this view."""
        return sum(size for name in names for size in self.sizes(name).values())

    def check(self, *names: str) -> None:
        """Validate the tables eagerly, so a schema mismatch fails the job before it writes."""
        for name in names:
            self._facts(name)

    def record(self, name: str) -> None:
        """Save the manifest and store this view's file list under its fingerprint."""
        if self._store:
            self._manifests[name].save()
            file_list_path = f"_inputs/{name}/{self.fingerprint(name)}.json"
            if not self._store.exists(file_list_path):
                # Concurrent table builds may write the same file list.
                with suppress(FileExistsError):
                    self._store.publish_text(
                        file_list_path, json.dumps(self.files(name))
                    )

    def recorded(self, name: str, fingerprint: str) -> list[DataFile]:
        """Load the file list recorded for a table under the given fingerprint."""
        entries = json.loads(
            self._store.read_text(f"_inputs/{name}/{fingerprint}.json")
        )
        return [DataFile(*entry) for entry in entries]

    def table(self, name: str) -> DataFrame:
        files = self.files(name)
        if (name, files) not in self._opened:
            is_unfiltered = self._wanted(name) == (None, None)
            paths = (
                [f"{self.data_dir}/{name}.parquet"]
                if is_unfiltered
                else [file.path for file in files]
            )
            self._opened[name, files] = read_with_schema(
                self.spark, paths, INPUT_SCHEMAS[name]
            )
        return self._opened[name, files]

    def part(self, name: str, files: Sequence[DataFile]) -> DataFrame:
        """Read a subset of a table's files."""
        self.check(name)
        return read_with_schema(
            self.spark, [file.path for file in files], INPUT_SCHEMAS[name]
        )

    @property
    def binance(self) -> DataFrame:
        return self.table("binance_ticks")

    @property
    def kucoin(self) -> DataFrame:
        return self.table("kucoin_ticks")

    @property
    def ticks(self) -> DataFrame:
        """The union of the Binance and KuCoin feeds."""
        return self.binance.unionByName(self.kucoin)

    @property
    def cadence(self) -> DataFrame:
        """Externally supplied typical message gaps for the KuCoin streams."""
        return self.table("kucoin_cadence")

    @property
    def deliveries(self) -> DataFrame:
        """Ticks that were recovered or corrected after the session."""
        return self.table("late_ticks")

    @property
    def lines(self) -> DataFrame:
        """Raw log lines that have not been decoded yet."""
        return self.table("tick_lines")

    def _wanted(self, name: str) -> tuple:
        return (self._events, self._receptions) if name in FEEDS else (None, None)

    def _facts(self, name: str) -> dict[DataFile, FileStats]:
        cache_key = (name, *self._wanted(name))
        if cache_key not in self._chosen:
            self._chosen[cache_key] = self._choose(*cache_key)
        return self._chosen[cache_key]

    def _choose(
        self,
        name: str,
        event_periods: Sequence[Period] | None,
        reception_periods: Sequence[Period] | None,
    ) -> dict[DataFile, FileStats]:
        table_dir = f"{name}.parquet"
        partition_filter = (
            event_periods
            if self.spark.conf.get(TRUST_FOLDER_NAMES_KEY, "true") == "true"
            else None
        )
        candidate_files = self._folder.files(
            table_dir,
            lambda path: _overlaps_requested_periods(
                infer_partition_period(path), partition_filter
            ),
        )
        file_stats = self._manifests[name].facts(list(candidate_files))
        for file, stats in file_stats.items() if partition_filter else ():
            partition_period = infer_partition_period(file.path.partition(table_dir)[2])
            if (
                partition_period != ALL_TIME
                and stats.events
                and not partition_period.covers(stats.events)
            ):
                raise ValueError(
                    f"{file.path} has event times outside its folder's; see {TRUST_FOLDER_NAMES_KEY}"
                )
        return {
            file: stats
            for file, stats in file_stats.items()
            if _overlaps_requested_periods(stats.events, event_periods)
            and _overlaps_requested_periods(stats.receptions, reception_periods)
        }
