"""Streaming versions of the batch analysis, where late ticks update previously written rows.

Each job logs its ticks, identifies the groups affected by a micro-batch, recomputes them from
the log and overwrites their stored rows. The cost per batch scales with the affected groups,
not the length of the history.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from twinclock.columns import MESSAGE_KEY, RECEPTION, STREAM_KEY, TIME
from twinclock.functions.ticks import is_matchable
from twinclock.functions.time import during, floor_time
from twinclock.maintenance.incremental import (
    Touched,
    retime,
    touched_chunks,
    touched_minutes,
)
from twinclock.maintenance.loading import TICK_STORE
from twinclock.operators.joins import union_all
from twinclock.plans import catalog
from twinclock.plans.episodes import find_episodes
from twinclock.plans.matching import (
    INSTRUMENT_CHUNK_KEYS,
    chunk_start,
    match_ticks,
    pair_messages,
    required_tick_period,
)
from twinclock.plans.messages import deduplicate_messages
from twinclock.plans.scoring import flag_fresh_pairs, is_mismatch
from twinclock.plans.timing import compute_message_timing, prepare_timing_ticks
from twinclock.settings import MINUTE, Settings
from twinclock.sources.schemas import (
    BIGINT,
    STRING,
    TICK_COLUMNS,
    TICK_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from twinclock.sources.scratch import stage
from twinclock.sources.tables import TableLayout, Table
from twinclock.streaming.base import MicroBatch, LiveJob

TIMING = replace(
    catalog.KUCOIN_TIMING.layout,
    name="timing",
    schema=StructType(
        [*catalog.KUCOIN_TIMING.layout.schema, StructField("feed", STRING)]
    ),
)

TICKS_BY_RECEPTION = TableLayout(
    "ticks",
    build_schema({**TICK_COLUMNS, "received_at": TIMESTAMP}),
    STREAM_KEY,
    time="received_at",
)
MESSAGES = TableLayout("messages", TICK_SCHEMA, cluster_by=STREAM_KEY)
MISMATCH_COUNTS = TableLayout(
    "mismatch_counts",
    build_schema(
        {
            "chunk": BIGINT,
            "normalizedSymbol": STRING,
            "minute_bucket": TIMESTAMP,
            "first_time": TIMESTAMP,
            "message_count": BIGINT,
            "fresh_count": BIGINT,
            "mismatch_count": BIGINT,
        }
    ),
    cluster_by=("normalizedSymbol",),
    time="first_time",
)


def _read_ticks_for_chunks(
    chunks: Touched, tick_log: Table, settings: Settings
) -> DataFrame:
    return tick_log.read_around(
        required_tick_period(period, settings) for period in chunks.periods
    )


class LiveTiming(LiveJob):
    """Compute lag, continuity status and distortion for both feeds.

    Each timing row retains its input columns, so the output table also serves as the tick log.
    """

    name = "live_timing"

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        ticks = union_all(
            df.withColumn("feed", F.lit(feed)) for feed, df in streams.items()
        )
        return prepare_timing_ticks(ticks, self.settings)

    def apply(self, batch: MicroBatch) -> None:
        table = self.open(TIMING)
        if batch.is_new_to(table):
            minutes = touched_minutes(batch.rows, self.settings)
            existing_timing = minutes.restrict(table.read_around(minutes.periods))
            ticks = existing_timing.select(batch.rows.columns).unionByName(batch.rows)
            timing = compute_message_timing(ticks, self.settings, apart_by=["feed"])
            table.replace_groups(minutes.groups, timing, minutes.periods, batch.marks)

    def result(self) -> DataFrame:
        return catalog.KUCOIN_TIMING.published(self.open(TIMING).read())


class LiveEpisodes(LiveJob):
    """Detect KuCoin episodes, including those that are still open."""

    name = "live_episodes"
    inputs = ("kucoin_ticks",)

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["kucoin_ticks"].where(during(self.settings.session))

    def apply(self, batch: MicroBatch) -> None:
        tick_log = self.open(TICK_STORE)
        table = self.open(catalog.EPISODES.layout)
        batch.append_to(tick_log, batch.rows)
        if batch.is_new_to(table):
            minutes = touched_minutes(batch.rows, self.settings)
            timing = retime(
                tick_log.read_around(minutes.periods), minutes, self.settings
            )
            episodes = find_episodes(timing, self.settings)
            table.replace_groups(minutes.groups, episodes, minutes.periods, batch.marks)

    def result(self) -> DataFrame:
        return catalog.EPISODES.published(self.open(catalog.EPISODES.layout).read())


class LiveMatchReception(LiveJob):
    """Match ticks by reception time, regardless of which feed arrives first."""

    name = "live_match_reception"

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        is_eligible = is_matchable(self.settings.metric) & during(
            self.settings.matching
        )
        return super().transform(streams).where(is_eligible)

    def apply(self, batch: MicroBatch) -> None:
        tick_log = self.open(TICK_STORE)
        table = self.open(catalog.MATCH_RECEPTION.layout)
        batch.append_to(tick_log, batch.rows)
        if batch.is_new_to(table):
            chunks = touched_chunks(batch.rows, self.settings)
            ticks = _read_ticks_for_chunks(chunks, tick_log, self.settings)
            matches = match_ticks(ticks, "reception", self.settings, chunks.groups)
            table.replace_groups(chunks.groups, matches, chunks.periods, batch.marks)

    def result(self) -> DataFrame:
        return catalog.MATCH_RECEPTION.published(
            self.open(catalog.MATCH_RECEPTION.layout).read()
        )


class LiveMismatchMonitor(LiveJob):
    """Count fresh pairs whose matched prices differ between the clocks, per instrument and minute.

    Ticks from one message share a reception time but not always an event time. Ticks are therefore
    stored by reception time for deduplication, and messages by event time for matching.
    Counts are stored per chunk, which is the unit of recomputation.
    """

    name = "live_mismatch_monitor"

    def transform(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        self.analysis.feeds.check("kucoin_cadence")
        ticks = super().transform(streams).where(is_matchable(self.settings.metric))
        return ticks.withColumn("received_at", F.timestamp_micros(RECEPTION))

    def apply(self, batch: MicroBatch) -> None:
        tick_log, messages, counts = map(
            self.open, (TICKS_BY_RECEPTION, MESSAGES, MISMATCH_COUNTS)
        )
        if not batch.is_new_to(counts):
            return
        batch.append_to(tick_log, batch.rows)
        logged_ticks = tick_log.read_around(tick_log.slots_of(batch.rows))
        affected_ticks = stage(
            logged_ticks.join(batch.rows, list(MESSAGE_KEY), "left_semi")
        )
        if batch.is_new_to(messages):
            messages.replace_groups(
                affected_ticks.select(*MESSAGE_KEY),
                deduplicate_messages(affected_ticks),
                messages.slots_of(affected_ticks),
                batch.marks,
            )
        chunks = touched_chunks(affected_ticks, self.settings)
        nearby_messages = _read_ticks_for_chunks(chunks, messages, self.settings)
        updated_counts = self._count(
            pair_messages(nearby_messages, self.settings, chunks.groups)
        )
        counts.replace_groups(
            chunks.groups, updated_counts, chunks.periods, batch.marks
        )

    def _count(self, pairs: DataFrame) -> DataFrame:
        flagged = flag_fresh_pairs(
            pairs, self.analysis.feeds.cadence, self.settings
        ).withColumns(
            {
                "chunk": chunk_start(self.settings),
                "normalizedSymbol": F.col("binanceSymbol"),
            }
        )
        return flagged.groupBy(
            *INSTRUMENT_CHUNK_KEYS, floor_time(MINUTE).alias("minute_bucket")
        ).agg(
            F.min(TIME).alias("first_time"),
            F.count("*").alias("message_count"),
            F.count_if("is_fresh").alias("fresh_count"),
            F.count_if(F.col("is_fresh") & (is_mismatch() == 1)).alias(
                "mismatch_count"
            ),
        )

    def result(self) -> DataFrame:
        count_columns = ("message_count", "fresh_count", "mismatch_count")
        return (
            self.open(MISMATCH_COUNTS)
            .read()
            .groupBy(F.col("normalizedSymbol").alias("binanceSymbol"), "minute_bucket")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
            .withColumn("mismatch_rate", F.try_divide("mismatch_count", "fresh_count"))
        )
