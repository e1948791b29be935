"""Invariant checks that reconcile stored tables with their sources and report violating groups.

An invariant compares two counts per group, so missing rows in one group cannot be offset by extra
rows in another. Both sides are partially aggregated before a single shuffle, with no joins or sorts.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, STREAM_KEY, TIME
from twinclock.functions.time import during, floor_time
from twinclock.operators.joins import union_all
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis, DerivedTable
from twinclock.plans.scoring import BINANCE_RECEPTION_KEYS, INSTRUMENT_REGIME_KEYS
from twinclock.plans.summaries import STREAM_REGIME_KEYS, is_persistent
from twinclock.plans.timing import STREAM_MINUTE_KEYS, VALID, prepare_timing_ticks
from twinclock.settings import HOUR
from twinclock.sources.schemas import BIGINT, STRING, build_schema
from twinclock.sources.tables import TableLayout

_INVARIANT_KEYS = ["table_name", "law"]

VIOLATIONS = TableLayout(
    "store_breaches",
    build_schema(
        dict.fromkeys([*_INVARIANT_KEYS, "group"], STRING)
        | {"expected": BIGINT, "found": BIGINT}
    ),
    cluster_by=_INVARIANT_KEYS,
    time=None,
)


class Invariant(NamedTuple):
    """A table check: ``groups`` holds keys with ``expected`` and ``found`` counts that must match."""

    table: DerivedTable
    name: str
    groups: DataFrame


def _count_by_side(
    keys: Sequence[str], **sides: DataFrame | tuple[DataFrame, Column]
) -> DataFrame:
    """Return each side's row count, or summed weight, for every group present on any side."""

    def select_weights(name: str) -> DataFrame:
        df, weight = sides[name] if isinstance(sides[name], tuple) else (sides[name], 1)
        weights = [
            F.lit(weight if side == name else 0).cast("long").alias(side)
            for side in sides
        ]
        return df.select(*keys, *weights)

    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sides]
    return union_all(map(select_weights, sides)).groupBy(*keys).agg(*sums)


def _cap_counts_at_one(counts: DataFrame, *sides: str) -> DataFrame:
    return counts.withColumns({side: F.least(side, F.lit(1)) for side in sides})


def _stream_invariants(analysis: Analysis) -> Iterator[Invariant]:
    for table in (catalog.BINANCE_TIMING, catalog.KUCOIN_TIMING):
        ticks = prepare_timing_ticks(
            analysis.ticks(*table.feeds, of=table.scope), analysis.settings
        )
        minute_counts = _count_by_side(
            STREAM_MINUTE_KEYS, expected=ticks, found=analysis.stored(table)
        )
        yield Invariant(table, "row_per_extracted_tick", minute_counts)

    is_distorted = (F.col("d_status") == VALID) & (F.col("d_micro") != 0)
    distorted = analysis.stored(catalog.KUCOIN_TIMING).where(is_distorted)
    messages, episodes = map(
        analysis.stored, (catalog.EPISODE_MESSAGES, catalog.EPISODES)
    )
    minute_counts = _count_by_side(
        STREAM_MINUTE_KEYS, expected=distorted, found=messages
    )
    yield Invariant(catalog.EPISODE_MESSAGES, "row_per_distorted_tick", minute_counts)
    lengths = episodes, F.col("run_length")
    run_counts = _count_by_side(
        [*STREAM_MINUTE_KEYS, "run_id"], expected=messages, found=lengths
    )
    yield Invariant(catalog.EPISODES, "length_counts_messages", run_counts)


def _pair_invariants(analysis: Analysis) -> Iterator[Invariant]:
    settings = analysis.settings
    sequence_keys = ["binanceSequence", "binanceSymbol"]
    is_binance_metric = (F.col("exchange") == BINANCE) & (
        F.col("name") == settings.metric
    )
    ticks = analysis.ticks(of=catalog.MATCHING).where(
        is_binance_metric & during(settings.matching)
    )
    ticks = ticks.select("sequence", "symbol", TIME).toDF(*sequence_keys, TIME)
    matches = {
        clock: analysis.stored(table) for clock, table in catalog.MATCHES.items()
    }
    for clock, table in catalog.MATCHES.items():
        match_counts = _count_by_side(
            ticks.columns, expected=ticks, found=matches[clock]
        )
        yield Invariant(
            table,
            "holds_every_tick",
            _cap_counts_at_one(match_counts, "expected", "found"),
        )

    pairs, relative_timing = map(
        analysis.stored, (catalog.CLOCK_COMPARISON, catalog.RELATIVE_TIMING)
    )
    sequence_counts = _count_by_side([*sequence_keys, "regime"], **matches, found=pairs)
    # A sequence number present for only one clock still contributes its rows.
    combinations = F.greatest(F.col("reception") * F.col("extraction"), *matches)
    sequence_counts = sequence_counts.withColumn("expected", combinations).drop(
        *matches
    )
    yield Invariant(catalog.CLOCK_COMPARISON, "row_per_combination", sequence_counts)
    reception_counts = _count_by_side(
        BINANCE_RECEPTION_KEYS, expected=pairs, found=relative_timing
    )
    reception_counts = _cap_counts_at_one(reception_counts, "expected", "found")
    yield Invariant(catalog.RELATIVE_TIMING, "holds_every_pair", reception_counts)


def _summary_invariants(analysis: Analysis) -> Iterator[Invariant]:
    """Yield the summary invariants, which cover all stored periods as the summaries do."""

    def read_all(table: DerivedTable) -> DataFrame:
        return analysis.open(table.layout).read()

    metrics = read_all(catalog.STREAM_METRICS)
    episodes = read_all(catalog.EPISODES)
    # Deduplicate because a stream's message count is repeated for both signs.
    messages = metrics.select(*STREAM_REGIME_KEYS, "message_count").distinct(), F.col(
        "message_count"
    )
    stream_counts = _count_by_side(
        STREAM_REGIME_KEYS, expected=read_all(catalog.KUCOIN_TIMING), found=messages
    )
    yield Invariant(catalog.STREAM_METRICS, "counts_messages", stream_counts)
    sign_keys = ["regime", "run_sign"]
    runs = (metrics.dropna(subset="run_sign"), F.col("episode_count"))
    sign_counts = _count_by_side(
        [*STREAM_KEY, *sign_keys], expected=episodes, found=runs
    )
    yield Invariant(catalog.STREAM_METRICS, "counts_episodes", sign_counts)

    runs = read_all(catalog.PERSISTENT_RUN_QUANTILES), F.col("persistent_episode_count")
    sign_counts = _count_by_side(
        sign_keys, expected=episodes.where(is_persistent(analysis.settings)), found=runs
    )
    yield Invariant(
        catalog.PERSISTENT_RUN_QUANTILES, "counts_persistent_episodes", sign_counts
    )

    hourly = read_all(catalog.RELATIVE_TIMING).withColumn(TIME, floor_time(HOUR))
    deciles = read_all(catalog.RELATIVE_DECILES)
    hour_counts = _count_by_side(
        [TIME, *INSTRUMENT_REGIME_KEYS, "name"], expected=hourly, found=deciles
    )
    yield Invariant(
        catalog.RELATIVE_DECILES,
        "row_per_hour",
        _cap_counts_at_one(hour_counts, "expected"),
    )


def build_invariants(analysis: Analysis) -> list[Invariant]:
    """Build invariants for all stored tables except the two that hold only a subset of the pairs."""
    return [
        *_stream_invariants(analysis),
        *_pair_invariants(analysis),
        *_summary_invariants(analysis),
    ]


def check_invariants(invariants: Iterable[Invariant]) -> DataFrame:
    """Return, per invariant, one row for each violating group and one for all passing groups.

    ``group`` holds the violating group's keys as JSON, and is null for the passing groups.
    """

    def label_violations(invariant: Invariant) -> DataFrame:
        keys = F.struct(*invariant.groups.drop("expected", "found").columns)
        json_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }
        return invariant.groups.select(
            F.lit(invariant.table.name).alias("table_name"),
            F.lit(invariant.name).alias("law"),
            F.when(
                F.col("expected") != F.col("found"), F.to_json(keys, json_options)
            ).alias("group"),
            "expected",
            "found",
        )

    sums = [F.sum(side).alias(side) for side in ("expected", "found")]
    grouped = union_all(map(label_violations, invariants)).groupBy(
        *_INVARIANT_KEYS, "group"
    )
    return grouped.agg(F.count("*").alias("groups"), *sums)


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Return the group count, violation count and both totals for each invariant with any groups."""
    return check_results.groupBy(*_INVARIANT_KEYS).agg(
        F.sum("groups").alias("group_count"),
        F.count("group").alias("breach_count"),
        F.sum("expected").alias("expected_total"),
        F.sum("found").alias("found_total"),
    )
