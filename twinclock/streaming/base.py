"""Shared infrastructure for live jobs: input streams, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twinclock.operators.joins import union_all
from twinclock.plans.analysis import Analysis
from twinclock.settings import MINUTE
from twinclock.sources.files import Folder, without_scheme
from twinclock.sources.footers import validate_file_schemas
from twinclock.sources.schemas import INPUT_SCHEMAS
from twinclock.sources.scratch import staging_scope
from twinclock.sources.sinks import WriteDistribution
from twinclock.sources.tables import TableLayout, Table
from twinclock.streaming.checkpoint import iter_batch_files

# A batch usually affects only the last few minutes, so avoid rewriting a whole hour.
LIVE_PARTITION_DURATION = MINUTE
# Every append adds small files, so partitions are compacted once they exceed this many writes.
MAX_WRITES_PER_PARTITION = 16


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same rows and batch ID."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> dict:
        """The commit metadata to include with every table write made by this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.mark("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(f"{table.path} is ahead of the stream's checkpoint")
        return last_batch_id < self.number

    def append_to(self, table: Table, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(df, self.marks)
            if (self.number + 1) % MAX_WRITES_PER_PARTITION == 0:
                table.compact(MAX_WRITES_PER_PARTITION)


class LiveJob(ABC):
    """A streaming query whose tables and checkpoint are stored in ``<out_dir>/<name>``.

    Args:
        slot: the partition duration of the job's tables. Within a partition, a batch rewrites only
            the files that contain an affected group.
    """

    name: str
    inputs: tuple[str, ...] = ("binance_ticks", "kucoin_ticks")

    def __init__(self, analysis: Analysis, slot: int = LIVE_PARTITION_DURATION) -> None:
        self.analysis = analysis
        self.slot = slot
        self.spark = analysis.spark
        self.settings = analysis.settings
        self.folder = f"{analysis.out_dir}/{self.name}"
        self._checkpoint = f"{self.folder}/checkpoint"

    def open(self, layout: TableLayout) -> Table:
        return replace(layout, slot=self.slot, dealing=WriteDistribution.HASH).at(
            self.spark, self.folder
        )

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the job's streaming transformations. Defaults to a union of the inputs."""
        return union_all(streams.values())

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the tables with a micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, landing_dir: str, **trigger) -> StreamingQuery:
        """Start streaming the Parquet files that arrive in ``<landing_dir>/<input table>``.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. If omitted, the query processes the
        available files and then stops. A schema mismatch fails the query before any write.
        """
        validated_paths = self._check_present(landing_dir)
        streams = {
            name: self.spark.readStream.schema(INPUT_SCHEMAS[name])
            .option("recursiveFileLookup", True)
            .parquet(f"{landing_dir}/{name}")
            for name in self.inputs
        }
        return (
            self.transform(streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(
                lambda df, batch_id: self._handle(
                    MicroBatch(df, batch_id), validated_paths
                )
            )
            .start()
        )

    def _check_present(self, landing_dir: str) -> set[str]:
        """Validate the schemas of the files present at startup and return their paths."""
        validated_paths = set()
        for name in self.inputs:
            paths = [file.path for file in Folder(self.spark, landing_dir).files(name)]
            validate_file_schemas(self.spark, paths, INPUT_SCHEMAS[name])
            validated_paths.update(map(without_scheme, paths))
        return validated_paths

    def _handle(self, batch: MicroBatch, validated_paths: set[str]) -> None:
        """Validate only the batch's new files, to avoid relisting folders, then apply the batch."""
        paths = iter_batch_files(Folder(self.spark, self._checkpoint), batch.number)
        new_paths = [
            path for path in paths if without_scheme(path) not in validated_paths
        ]
        for name in self.inputs:
            validate_file_schemas(
                self.spark,
                [path for path in new_paths if f"/{name}/" in path],
                INPUT_SCHEMAS[name],
            )
        with staging_scope(self.spark):
            self.apply(batch)
