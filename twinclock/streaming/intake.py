"""Append-only live jobs: decoding raw lines and deduplicating redelivered ticks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.functions.time import floor_time
from twinclock.maintenance.loading import REJECTED_LINES, TICK_STORE, accepted, rejected
from twinclock.operators.joins import null_safe_anti_join
from twinclock.session import run_concurrently
from twinclock.settings import MINUTE
from twinclock.sources.lines import decode_lines
from twinclock.sources.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from twinclock.sources.scratch import stage
from twinclock.sources.tables import TableLayout
from twinclock.streaming.base import MicroBatch, LiveJob

LINE_COUNTS = TableLayout(
    "line_counts",
    build_schema(
        {
            "topic": STRING,
            "minute_bucket": TIMESTAMP,
            "outcome": STRING,
            "line_count": BIGINT,
            "first_line_id": BIGINT,
            "last_line_id": BIGINT,
        }
    ),
    cluster_by=("topic", "outcome"),
    time="minute_bucket",
)


def _merge_line_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("topic", "minute_bucket", "outcome").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    )


class LiveIngest(LiveJob):
    """Decodes lines into a tick store and a quarantine table, counting them by minute and outcome.

    Each batch appends partial counts, which are aggregated on read.
    """

    name = "live_ingest"
    inputs = ("tick_lines",)

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return decode_lines(streams["tick_lines"])

    def apply(self, batch: MicroBatch) -> None:
        decoded_df = stage(batch.rows)
        line_counts_df = decoded_df.withColumns(
            {
                "minute_bucket": floor_time(MINUTE, "logged_at"),
                "line_count": F.lit(1),
                "first_line_id": F.col("line_id"),
                "last_line_id": F.col("line_id"),
            }
        )
        dfs_by_table = {
            self.open(TICK_STORE): accepted(decoded_df),
            self.open(REJECTED_LINES): rejected(decoded_df),
            self.open(LINE_COUNTS): _merge_line_counts(line_counts_df),
        }
        run_concurrently(
            self.spark,
            lambda table: batch.append_to(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def result(self) -> DataFrame:
        return _merge_line_counts(self.open(LINE_COUNTS).read())


class LiveDedupe(LiveJob):
    """Stores each distinct tick once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would need unbounded state. Duplicates share the same event time, so it is
    enough to check the tick store partitions that the batch's rows belong to.
    """

    name = "live_dedupe"

    def apply(self, batch: MicroBatch) -> None:
        store = self.open(TICK_STORE)
        stored_df = store.read_around(store.slots_of(batch.rows))
        batch.append_to(store, null_safe_anti_join(batch.rows.distinct(), stored_df))

    def result(self) -> DataFrame:
        return self.open(TICK_STORE).read()
