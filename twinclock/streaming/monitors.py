"""Streaming metrics built on mergeable aggregates, so late ticks require no recomputation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, RECEPTION, STREAM_KEY, TIME
from twinclock.functions.prices import is_finite
from twinclock.functions.ticks import clamped_lag, is_resume
from twinclock.functions.time import floor_time, floor_to
from twinclock.operators.asof import explode_time_blocks
from twinclock.operators.intervals import label_overlapping_intervals
from twinclock.settings import ALL_TIME, HOUR, MINUTE, SECOND, Period
from twinclock.sources.schemas import (
    BIGINT,
    DOUBLE,
    STREAM_COLUMNS,
    STRING,
    TIMESTAMP,
    WIDE_INTEGER,
    build_schema,
)
from twinclock.sources.scratch import stage_lookup, stage
from twinclock.sources.tables import TableLayout
from twinclock.streaming.base import MicroBatch, LiveJob

WINDOW_SECONDS = 60
SLIDE_SECONDS = 30
SESSION_GAP = 5 * SECOND

_SYMBOL_KEYS = ("exchange", "symbol")

LAG_SUMS = TableLayout(
    "lag_sums",
    build_schema(
        {
            "exchange": STRING,
            "symbol": STRING,
            "slide_start": TIMESTAMP,
            "message_count": BIGINT,
            "extracted_count": BIGINT,
            "total_lag_micro": WIDE_INTEGER,
            "max_lag_micro": BIGINT,
        }
    ),
    cluster_by=_SYMBOL_KEYS,
    time="slide_start",
)

LATEST_TICKS = TableLayout(
    "latest_ticks",
    build_schema(
        {
            **STREAM_COLUMNS,
            "value": DOUBLE,
            "sequence": BIGINT,
            RECEPTION: BIGINT,
            EXTRACTION: BIGINT,
            "update_count": BIGINT,
        }
    ),
    cluster_by=STREAM_KEY,
    time=None,
)

SESSIONS = TableLayout(
    "activity_sessions",
    build_schema(
        {
            "exchange": STRING,
            "symbol": STRING,
            "first_time": TIMESTAMP,
            "last_time": TIMESTAMP,
            "message_count": BIGINT,
            "resume_count": BIGINT,
        }
    ),
    cluster_by=_SYMBOL_KEYS,
    time="last_time",
)


class LiveLagWindows(LiveJob):
    """Compute message rate and lag per symbol over sliding windows.

    Each micro-batch appends partial aggregates per 30-second slide, which are combined into
    windows at read time. The query is stateless and append-only, however late a tick arrives.
    """

    name = "live_lag_windows"

    def apply(self, batch: MicroBatch) -> None:
        slide_start = floor_time(SLIDE_SECONDS * SECOND).alias("slide_start")
        partial_aggregates = batch.rows.groupBy(*_SYMBOL_KEYS, slide_start).agg(
            F.count("*").alias("message_count"),
            F.count(EXTRACTION).alias("extracted_count"),
            F.sum(clamped_lag().cast(WIDE_INTEGER)).alias("total_lag_micro"),
            F.max(clamped_lag()).alias("max_lag_micro"),
        )
        batch.append_to(self.open(LAG_SUMS), partial_aggregates)

    def result(self) -> DataFrame:
        window = F.window(
            "slide_start", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        message_count = F.sum("message_count")
        extracted_count = F.sum("extracted_count")
        total_lag = F.sum("total_lag_micro").cast("double")
        partial_aggregates = (
            self.open(LAG_SUMS).read().withColumn("window_start", window["start"])
        )
        return partial_aggregates.groupBy(*_SYMBOL_KEYS, "window_start").agg(
            message_count.alias("message_count"),
            (message_count / WINDOW_SECONDS).alias("message_rate_per_second"),
            (message_count - extracted_count).alias("unextracted_count"),
            F.try_divide(total_lag, extracted_count).alias("mean_lag_micro"),
            F.max("max_lag_micro").alias("max_lag_micro"),
        )


class LiveLatestTicks(LiveJob):
    """Track the latest finite value of each stream, keeping one small state row per stream."""

    name = "live_latest_ticks"

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        latest_tick = F.max(F.struct(RECEPTION, "sequence", EXTRACTION, "value"))
        ticks = super().transform(streams)
        return (
            ticks.where(is_finite(F.col("value")))
            .groupBy(*STREAM_KEY)
            .agg(latest_tick.alias("newest"), F.count("*").alias("update_count"))
            .select(*STREAM_KEY, "newest.*", "update_count")
        )

    def apply(self, batch: MicroBatch) -> None:
        table = self.open(LATEST_TICKS)
        updates = stage(batch.rows)
        if batch.is_new_to(table):
            table.replace_groups(
                updates.select(*STREAM_KEY), updates, marks=batch.marks
            )

    def result(self) -> DataFrame:
        return self.open(LATEST_TICKS).read()


def _filter_sessions_near_cells(sessions: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the sessions within `SESSION_GAP` of any cell with the same symbol."""
    first_micros = F.unix_micros("first_time")
    last_micros = F.unix_micros("last_time")
    start = first_micros - SESSION_GAP
    end = last_micros + SESSION_GAP
    cell_ranges = cells.select(
        *_SYMBOL_KEYS, first_micros.alias("from"), last_micros.alias("to")
    )
    return (
        sessions.withColumn("minute", explode_time_blocks(start, end - start, MINUTE))
        .join(
            cell_ranges.withColumn("minute", floor_to(F.col("from"), MINUTE)),
            [*_SYMBOL_KEYS, "minute"],
        )
        .where((F.col("from") <= end) & (F.col("to") >= start))
        .select(sessions.columns)
        .distinct()
    )


class LiveActivitySessions(LiveJob):
    """Sessionize ticks per symbol, allowing late ticks to extend or merge sessions.

    Spark's session windows need a watermark to be updated and process each symbol in a single
    task. Instead, ticks are pre-aggregated into cells: time buckets of width `SESSION_GAP`, whose
    ticks always belong to the same session. Cells are then merged with only nearby stored sessions.
    """

    name = "live_activity_sessions"

    def apply(self, batch: MicroBatch) -> None:
        table = self.open(SESSIONS)
        (min_time,) = batch.rows.agg(F.min(F.unix_micros(TIME))).first()
        if min_time is None or not batch.is_new_to(table):
            return
        cells = stage(
            batch.rows.groupBy(
                floor_time(SESSION_GAP).alias("cell"), *_SYMBOL_KEYS
            ).agg(
                F.min(TIME).alias("first_time"),
                F.max(TIME).alias("last_time"),
                F.count("*").alias("message_count"),
                F.count_if(is_resume()).alias("resume_count"),
            )
        )
        affected_sessions = stage_lookup(
            _filter_sessions_near_cells(
                table.read(Period(min_time - SESSION_GAP, ALL_TIME.end)), cells
            )
        )
        intervals = affected_sessions.unionByName(cells.drop("cell"))
        intervals = intervals.withColumn("start", F.unix_micros("first_time"))
        padded_end = F.unix_micros("last_time") + SESSION_GAP
        sessions = (
            label_overlapping_intervals(
                stage(intervals),
                _SYMBOL_KEYS,
                "start",
                padded_end,
                "session",
                bucket=HOUR,
            )
            .groupBy(*_SYMBOL_KEYS, "session")
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("message_count").alias("message_count"),
                F.sum("resume_count").alias("resume_count"),
            )
        )
        stale_keys = affected_sessions.select(*_SYMBOL_KEYS, "first_time")
        table.replace_groups(
            stale_keys, sessions, table.slots_of(affected_sessions), batch.marks
        )

    def result(self) -> DataFrame:
        return self.open(SESSIONS).read()
