"""Partial results computed per hourly partition of a table and cached until that partition changes.

Stored files are immutable, so a partition's file names identify its contents. Each partial result
is keyed by a hash of those names. It cannot become stale, no matter which job rewrites the table or
where that job stops, because a changed partition is simply a cache miss::

    <out>/_partials/<table>/<kind>/<write id>/hour=2026030314/
    <out>/_partials/<table>/<kind>/ready/2026030314-<digest>.<write id>

It is safe to delete ``_partials`` between runs. Missing results are recomputed.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import during
from twinclock.settings import ALL_TIME, Period
from twinclock.sources.files import Folder
from twinclock.sources.footers import read_with_schema
from twinclock.sources.tables import Table


def get_hour_fingerprints(
    table: Table, periods: Iterable[Period] = (ALL_TIME,)
) -> dict[Period, str]:
    """Map each stored hour that overlaps the periods to a fingerprint of its file names."""
    fingerprints = {}
    for partition_dir, files in groupby(
        table.files(periods), lambda file: file.split("/")[1]
    ):
        digest = sha256("".join(files).encode()).hexdigest()[:16]
        fingerprints[table.layout.span(partition_dir)] = (
            f"{partition_dir.removeprefix('hour=')}-{digest}"
        )
    return fingerprints


def get_partials_folder(table: Table) -> Folder:
    """Return the directory for a table's partial results, with one subdirectory per kind."""
    out_dir, table_name = posixpath.split(table.path)
    return Folder(table.spark, f"{out_dir}/_partials/{table_name}")


@dataclass(frozen=True)
class PartialAggregate:
    """One kind of partial result, computed and cached per hour.

    Attributes:
        derive: computes the result from stored rows. It must preserve their ``hour`` column.
    """

    kind: str
    derive: Callable[[DataFrame], DataFrame]
    _deriving: Lock = field(default_factory=Lock, init=False, compare=False)

    def found(
        self, table: Table, periods: Iterable[Period]
    ) -> dict[Period, str | None]:
        """Map each stored hour to the path of its partial result, or None if not yet computed."""
        folder = self._folder(table)
        write_ids = dict(marker.split(".") for marker in folder.children("ready"))
        return {
            hour: (
                f"{folder.path}/{self._place(fingerprint, write_ids[fingerprint])}"
                if fingerprint in write_ids
                else None
            )
            for hour, fingerprint in get_hour_fingerprints(table, periods).items()
        }

    def update(
        self, table: Table, periods: Iterable[Period] = (ALL_TIME,)
    ) -> dict[Period, str]:
        """Compute only the missing hours, in one pass, and return both cached and new paths."""
        with self._deriving:
            paths_by_hour = self.found(table, periods)
            if not (
                missing_hours := [
                    hour for hour, path in paths_by_hour.items() if path is None
                ]
            ):
                return paths_by_hour
            folder = self._folder(table)
            write_id = uuid.uuid4().hex
            self._write(
                self._derived(table, missing_hours), f"{folder.path}/{write_id}"
            )
            for fingerprint in get_hour_fingerprints(table, missing_hours).values():
                folder.make(self._place(fingerprint, write_id))
                folder.make(f"ready/{fingerprint}.{write_id}")
            return paths_by_hour | self.found(table, missing_hours)

    def read(self, table: Table, periods: Iterable[Period] = (ALL_TIME,)) -> DataFrame:
        """Read the partial results for hours that overlap the periods, computing missing ones."""
        schema = self._derived(table, []).drop("hour").schema
        return read_with_schema(
            table.spark, list(self.update(table, periods).values()), schema
        )

    def within(self, table: Table, period: Period) -> DataFrame:
        """Return partial results for an exact period. Only partly covered hours bypass the cache."""
        hours = list(get_hour_fingerprints(table, [period]))
        boundary_hours = [hour for hour in hours if not period.covers(hour)]
        boundary_df = self._derived(
            table, boundary_hours, during(period, table.layout.time)
        ).drop("hour")
        return self.read(table, list(filter(period.covers, hours))).unionByName(
            boundary_df
        )

    def _derived(
        self, table: Table, hours: list[Period], predicate: Column | bool = True
    ) -> DataFrame:
        hour_column = table.layout.partition_columns()["hour"]
        return self.derive(
            table.read_around(hours)
            .where(F.lit(predicate))
            .withColumn("hour", hour_column)
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.hint("rebalance", "hour").write.parquet(path, partitionBy="hour")

    def _folder(self, table: Table) -> Folder:
        return Folder(
            table.spark, f"{get_partials_folder(table).qualified}/{self.kind}"
        )

    @staticmethod
    def _place(fingerprint: str, write_id: str) -> str:
        return f"{write_id}/hour={fingerprint.partition('-')[0]}"
