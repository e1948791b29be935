"""Derived table definitions: schemas, clustering keys and dependencies."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from twinclock.columns import (
    EXTRACTION,
    FEEDS,
    RECEPTION,
    RESUMED,
    STREAM_KEY,
    TIME,
    side_clock_column,
)
from twinclock.counted import COPIES
from twinclock.functions.shapes import explode_constants
from twinclock.functions.ticks import without_hyphens
from twinclock.operators.joins import union_all
from twinclock.operators.ordered import NO_HOT_KEYS, OrderedGroups
from twinclock.plans import rollups
from twinclock.plans.analysis import Analysis, DerivedTable, Scope, SummarySpec
from twinclock.plans.episodes import episodes_from_messages, find_episodes, tag_episodes
from twinclock.plans.matching import (
    compare_clocks,
    match_ticks,
    match_range_partitioned,
    pair_messages,
    select_sequence_numbers,
    find_hot_sequence_numbers,
)
from twinclock.plans.scoring import (
    BINANCE_RECEPTION_KEYS,
    RELATIVE_MEASURES,
    compute_hourly_deciles,
    link_to_episodes,
    add_relative_timing,
    score_fresh_pairs,
)
from twinclock.plans.summaries import (
    measure_cadence,
    summarize_run_length_spread,
    summarize_streams,
)
from twinclock.plans.timing import (
    STREAM_HOUR_KEYS,
    compare_with_predecessor,
    compute_message_timing,
    range_partition_stream_minutes,
    prepare_timing_ticks,
    compute_range_partitioned_timing,
)
from twinclock.session import run_concurrently
from twinclock.settings import ALL_TIME, HOUR
from twinclock.sources.schemas import (
    BIGINT,
    CADENCE_COLUMNS,
    DOUBLE,
    INT,
    STREAM_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from twinclock.sources.scratch import stage_lookup, stage
from twinclock.sources.tables import TableLayout
from twinclock.sources.zones import CLOCK_BITS, COUNTER_BITS, ZoneMap

SESSION = Scope("session")
MATCHING = Scope("matching")
MATCHED_MESSAGES = Scope("matching", whole_messages=True)
_ALL_PERIODS = Scope(stamps=lambda _: ALL_TIME)


def _pair_layout(
    name: str, columns: dict[str, DataType], cluster_by: Sequence[str]
) -> TableLayout:
    return TableLayout(
        name, build_schema({**columns, COPIES: BIGINT}), cluster_by, counted=True
    )


def _timing_table(feed: str, instrument: Callable[[], Column]) -> DerivedTable:
    internal_columns = {
        EXTRACTION: BIGINT,
        "sequence": BIGINT,
        "minute_bucket": TIMESTAMP,
        "reception_gap": BIGINT,
    }
    columns = {
        "exchange": STRING,
        "symbol": STRING,
        RECEPTION: BIGINT,
        RESUMED: BIGINT,
        "name": STRING,
        TIME: TIMESTAMP,
        "regime": STRING,
        "lag_micro": BIGINT,
        "d_status": STRING,
        "d_micro": BIGINT,
    }

    def build_range_partitioned(analysis: Analysis) -> DataFrame | None:
        if analysis.crowded_minutes(table) is not NO_HOT_KEYS:
            return None
        return compute_range_partitioned_timing(
            analysis.ticks(*table.feeds, of=SESSION), analysis.settings
        )

    table = DerivedTable(
        TableLayout(
            f"{feed}_timing",
            build_schema(columns | internal_columns),
            cluster_by=(*STREAM_KEY, "regime"),
        ),
        lambda analysis: compute_message_timing(
            analysis.ticks(*table.feeds, of=SESSION),
            analysis.settings,
            crowd=analysis.crowded_minutes(table),
        ),
        feeds=(f"{feed}_ticks",),
        internal=tuple(internal_columns),
        zones=ZoneMap(instrument, {RECEPTION: CLOCK_BITS}),
        build_in_ranges=build_range_partitioned,
    )
    return table


BINANCE_TIMING = _timing_table("binance", lambda: F.col("symbol"))
KUCOIN_TIMING = _timing_table("kucoin", without_hyphens)

_RUN_COLUMNS = {
    TIME: TIMESTAMP,
    **STREAM_COLUMNS,
    "regime": STRING,
    "minute_bucket": TIMESTAMP,
    "run_sign": INT,
    "run_id": BIGINT,
}


def _range_partition_streams(
    analysis: Analysis, timing_table: DerivedTable
) -> OrderedGroups | None:
    """Range-partition timing rows by stream and hour, or return None if there may be hot keys.

    Runs are stored sorted by sign before time, so the files are ordered only if each stream-hour
    stays within one partition.
    """
    if analysis.crowded_hours(timing_table) is not NO_HOT_KEYS:
        return None
    if (df := analysis.written(timing_table)) is not None:
        return range_partition_stream_minutes(df, *STREAM_HOUR_KEYS)
    ticks = prepare_timing_ticks(
        analysis.ticks(*timing_table.feeds, of=SESSION), analysis.settings
    )
    return compare_with_predecessor(
        range_partition_stream_minutes(ticks, *STREAM_HOUR_KEYS)
    )


def _range_partitioned_messages(analysis: Analysis) -> DataFrame | None:
    streams = _range_partition_streams(analysis, KUCOIN_TIMING)
    return None if streams is None else tag_episodes(streams)


EPISODE_MESSAGES = DerivedTable(
    TableLayout(
        "episode_messages",
        build_schema(
            {
                **_RUN_COLUMNS,
                RECEPTION: BIGINT,
                "d_micro": BIGINT,
                "episode_size_micro": BIGINT,
            }
        ),
        cluster_by=(*STREAM_KEY, "regime", "run_sign", "run_id"),
    ),
    lambda analysis: tag_episodes(
        analysis.rows(KUCOIN_TIMING), analysis.crowded_minutes(KUCOIN_TIMING)
    ),
    inputs=(KUCOIN_TIMING,),
    build_in_ranges=_range_partitioned_messages,
)


def _episode_table(name: str, timing_table: DerivedTable) -> DerivedTable:
    columns = {
        **_RUN_COLUMNS,
        "run_length": BIGINT,
        "run_median_size_micro": DOUBLE,
        "run_start_time": BIGINT,
        "run_end_time": BIGINT,
        "total_distortion_micro": BIGINT,
    }

    def build_range_partitioned(analysis: Analysis) -> DataFrame | None:
        streams = _range_partition_streams(analysis, timing_table)
        return None if streams is None else find_episodes(streams, analysis.settings)

    return DerivedTable(
        TableLayout(
            name, build_schema(columns), cluster_by=(*STREAM_KEY, "regime", "run_sign")
        ),
        lambda analysis: find_episodes(
            analysis.rows(timing_table),
            analysis.settings,
            analysis.crowded_minutes(timing_table),
        ),
        inputs=(timing_table,),
        internal=("total_distortion_micro",),
        build_in_ranges=build_range_partitioned,
    )


EPISODES = _episode_table("episodes", KUCOIN_TIMING)
BINANCE_EPISODES = _episode_table("binance_episodes", BINANCE_TIMING)

PERSISTENT_RUN_QUANTILES = DerivedTable(
    TableLayout(
        "persistent_run_quantiles",
        build_schema(
            {
                TIME: TIMESTAMP,
                "regime": STRING,
                "run_sign": INT,
                "persistent_run_length_p50_q05": DOUBLE,
                "persistent_run_length_p50_q95": DOUBLE,
                "persistent_run_length_p95_q05": DOUBLE,
                "persistent_run_length_p95_q95": DOUBLE,
                "n_streams": BIGINT,
                "persistent_episode_count": BIGINT,
            }
        ),
        cluster_by=("regime", "run_sign"),
    ),
    lambda analysis: summarize_run_length_spread(
        analysis.rows(EPISODES), analysis.settings
    ),
    inputs=(EPISODES,),
    scope=_ALL_PERIODS,
    summary=SummarySpec(("regime",), rollups.revise_run_quantiles),
)

STREAM_METRICS = DerivedTable(
    TableLayout(
        "stream_metrics",
        build_schema(
            {
                TIME: TIMESTAMP,
                **STREAM_COLUMNS,
                "regime": STRING,
                "message_count": BIGINT,
                "message_rate_per_second": DOUBLE,
                "median_d0_micro": DOUBLE,
                "p95_d0_micro": DOUBLE,
                "mean_d0_micro": DOUBLE,
                "run_sign": INT,
                "run_type": STRING,
                "episode_count": BIGINT,
                "p95_run_length": DOUBLE,
                "median_run_length": DOUBLE,
                "persistent_run_share": DOUBLE,
                "total_run_transitions": BIGINT,
                "persistent_run_transitions": BIGINT,
                "persistent_episode_count": BIGINT,
                "median_persistent_run_size_micro": DOUBLE,
                "std_persistent_run_size_micro": DOUBLE,
                "median_non_persistent_run_size_micro": DOUBLE,
                "std_non_persistent_run_size_micro": DOUBLE,
            }
        ),
        cluster_by=(*STREAM_KEY, "regime", "run_sign"),
    ),
    lambda analysis: summarize_streams(
        analysis.rows(KUCOIN_TIMING), analysis.rows(EPISODES), analysis.settings
    ),
    inputs=(KUCOIN_TIMING, EPISODES),
    scope=_ALL_PERIODS,
    summary=SummarySpec((*STREAM_KEY, "regime"), rollups.revise_stream_metrics),
)

STREAM_CADENCE = TableLayout(
    "stream_cadence",
    build_schema({**CADENCE_COLUMNS, "gap_count": BIGINT}),
    cluster_by=("symbol", "name", "regime"),
    time=None,
)


def _match_table(clock: str, *lookup_columns: str) -> DerivedTable:
    columns = {
        TIME: TIMESTAMP,
        "normalizedSymbol": STRING,
        "binanceSymbol": STRING,
        "regime": STRING,
        "name": STRING,
        "binanceSequence": BIGINT,
        side_clock_column("binance", clock): BIGINT,
        "binance_value": DOUBLE,
        "kucoinSequence": BIGINT,
        side_clock_column("kucoin", clock): BIGINT,
        "kucoin_value": DOUBLE,
        "chunk": BIGINT,
    }

    def build_range_partitioned(analysis: Analysis) -> DataFrame | None:
        settings = analysis.settings
        crosses_hours = (
            HOUR % settings.chunk or settings.matching.start % settings.chunk
        )
        if crosses_hours or analysis.crowded_chunks():
            return None
        return match_range_partitioned(analysis.ticks(of=MATCHING), clock, settings)

    return DerivedTable(
        _pair_layout(
            f"match_{clock}", columns, cluster_by=("normalizedSymbol", "regime", "name")
        ),
        lambda analysis: match_ticks(
            analysis.ticks(of=MATCHING),
            clock,
            analysis.settings,
            crowd=analysis.crowded_chunks(),
        ),
        feeds=tuple(FEEDS),
        internal=("chunk",),
        scope=MATCHING,
        zones=ZoneMap(
            lambda: F.col("binanceSymbol"),
            {"binanceSequence": COUNTER_BITS}
            | dict.fromkeys(lookup_columns, CLOCK_BITS),
        ),
        build_in_ranges=build_range_partitioned,
    )


MATCH_RECEPTION = _match_table(
    "reception", "binanceReceptionTimeMicro", "kucoinReceptionTimeMicro"
)
MATCH_EXTRACTION = _match_table("extraction")
MATCHES = {"reception": MATCH_RECEPTION, "extraction": MATCH_EXTRACTION}

_BINANCE_CLOCK_COLUMNS = {
    "binanceReceptionTimeMicro": BIGINT,
    "binanceExtractionTimeMicro": BIGINT,
}
_BOTH_MATCH_COLUMNS = {
    **_BINANCE_CLOCK_COLUMNS,
    "binance_value_re": DOUBLE,
    "binance_value_ext": DOUBLE,
    "kucoinReceptionTimeMicro": BIGINT,
    "kucoinExtractionTimeMicro": BIGINT,
    "kucoin_value_re": DOUBLE,
    "kucoin_value_ext": DOUBLE,
    "kucoinSequence_re": BIGINT,
    "kucoinSequence_ext": BIGINT,
}
_SIDE_TIMING_COLUMNS = {
    "binance_lag_micro": BIGINT,
    "kucoin_lag_micro": BIGINT,
    "binance_d_micro": BIGINT,
    "kucoin_d_micro": BIGINT,
}


def _build_clock_comparison(analysis: Analysis) -> DataFrame:
    sequence_df = analysis.written(MATCH_RECEPTION)
    if sequence_df is None:
        sequence_df = select_sequence_numbers(
            analysis.ticks(of=MATCHING), analysis.settings
        )
    same_ticks = not any(table.name in analysis.given for table in MATCHES.values())
    feeds = analysis.feeds_for(MATCHING)
    expected_rows = (
        feeds.row_count("binance_ticks") if same_ticks else sequence_df.count()
    )
    match_dfs = map(analysis.rows, MATCHES.values())
    return compare_clocks(
        *match_dfs, find_hot_sequence_numbers(sequence_df, expected_rows), same_ticks
    )


CLOCK_COMPARISON = DerivedTable(
    _pair_layout(
        "clock_comparison",
        {
            TIME: TIMESTAMP,
            "regime": STRING,
            "name": STRING,
            "binanceSymbol": STRING,
            "binanceSequence": BIGINT,
            **_BOTH_MATCH_COLUMNS,
        },
        cluster_by=("binanceSymbol", "regime", "name"),
    ),
    _build_clock_comparison,
    inputs=(MATCH_RECEPTION, MATCH_EXTRACTION),
    scope=MATCHING,
    zones=rollups.PAIR_ZONE_MAP,
    bucket_by=BINANCE_RECEPTION_KEYS,
)

RELATIVE_TIMING = DerivedTable(
    _pair_layout(
        "relative_timing",
        {
            TIME: TIMESTAMP,
            "regime": STRING,
            "name": STRING,
            "binanceSymbol": STRING,
            **_BINANCE_CLOCK_COLUMNS,
            **_SIDE_TIMING_COLUMNS,
            "d_lag_micro": BIGINT,
            "d_d_micro": BIGINT,
        },
        cluster_by=("binanceSymbol",),
    ),
    lambda analysis: add_relative_timing(
        analysis.rows(CLOCK_COMPARISON),
        analysis.matched_rows(BINANCE_TIMING),
        analysis.matched_rows(KUCOIN_TIMING),
    ),
    inputs=(CLOCK_COMPARISON, BINANCE_TIMING, KUCOIN_TIMING),
    scope=MATCHING,
    bucket_by=BINANCE_RECEPTION_KEYS,
)


def _build_relative_deciles(analysis: Analysis) -> DataFrame:
    pairs = analysis.shared(CLOCK_COMPARISON)
    return compute_hourly_deciles(analysis.rows(RELATIVE_TIMING), pairs)


RELATIVE_DECILES = DerivedTable(
    TableLayout(
        "relative_deciles",
        build_schema(
            {TIME: TIMESTAMP, "binanceSymbol": STRING, "name": STRING, "regime": STRING}
            | {
                f"{measure}_d{k}": DOUBLE
                for measure in RELATIVE_MEASURES
                for k in range(1, 10)
            }
        ),
        cluster_by=("binanceSymbol", "name", "regime"),
    ),
    _build_relative_deciles,
    inputs=(CLOCK_COMPARISON, RELATIVE_TIMING),
    scope=Scope("matching", lambda period: period.widened(HOUR)),
    summary=SummarySpec(
        (TIME, "binanceSymbol", "name", "regime"), rollups.revise_deciles
    ),
)


def build_fresh_pairs(
    analysis: Analysis, cadence: DataFrame, freshness_factor: float | None = None
) -> DataFrame:
    """Build counted fresh pairs from a cadence table, optionally overriding the freshness factor."""
    pairs = analysis.shared(CLOCK_COMPARISON)
    freshness_factor = freshness_factor or analysis.settings.freshness_factor
    return score_fresh_pairs(
        pairs, analysis.rows(RELATIVE_TIMING), cadence, freshness_factor
    )


DISLOCATION_MISMATCH = DerivedTable(
    _pair_layout(
        "dislocation_mismatch",
        {
            TIME: TIMESTAMP,
            "binanceSymbol": STRING,
            "regime": STRING,
            "binanceSequence": BIGINT,
            "kucoin_value_re": DOUBLE,
            "kucoin_value_ext": DOUBLE,
            **_BINANCE_CLOCK_COLUMNS,
            "is_mismatch": INT,
            "mid_price_dislocation_bps_re": DOUBLE,
            "mid_price_dislocation_bps_ext": DOUBLE,
            "error_bps": DOUBLE,
            "sign_flip": INT,
            "d_lag_micro": BIGINT,
            "d_d_micro": BIGINT,
            **_SIDE_TIMING_COLUMNS,
            "q_d_arrival_p50": DOUBLE,
            "q_d_extraction_p50": DOUBLE,
        },
        cluster_by=("binanceSymbol", "regime"),
    ),
    lambda analysis: build_fresh_pairs(analysis, analysis.feeds.cadence),
    inputs=(CLOCK_COMPARISON, RELATIVE_TIMING),
    feeds=("kucoin_cadence",),
    scope=MATCHING,
)

DISLOCATION_MEASURED_CADENCE = DerivedTable(
    replace(DISLOCATION_MISMATCH.layout, name="dislocation_measured_cadence"),
    lambda analysis: build_fresh_pairs(
        analysis, stage_lookup(measure_cadence(analysis.matched_rows(KUCOIN_TIMING)))
    ),
    inputs=(CLOCK_COMPARISON, RELATIVE_TIMING, KUCOIN_TIMING),
    scope=MATCHING,
)


def _build_mismatch_episodes(analysis: Analysis) -> DataFrame:
    messages = analysis.matched_rows(EPISODE_MESSAGES)
    if analysis.written(EPISODES) is None:
        messages = stage(messages)
        hot_keys = analysis.matched_metric().crowded_minutes(KUCOIN_TIMING)
        episodes = episodes_from_messages(messages, analysis.settings, hot_keys)
    else:
        episodes = analysis.matched_rows(EPISODES)
    return link_to_episodes(analysis.rows(CLOCK_COMPARISON), messages, episodes)


MISMATCH_EPISODES = DerivedTable(
    _pair_layout(
        "mismatch_episodes",
        {
            "binanceSymbol": STRING,
            TIME: TIMESTAMP,
            "kucoinSymbol": STRING,
            "binanceSequence": BIGINT,
            "regime": STRING,
            **_BOTH_MATCH_COLUMNS,
            "is_mismatch": INT,
            "sign_flip": INT,
            "run_id": BIGINT,
            "minute_bucket": TIMESTAMP,
            "run_length": BIGINT,
            "run_median_size_micro": DOUBLE,
            "run_sign": INT,
        },
        cluster_by=("binanceSymbol", "regime"),
    ),
    _build_mismatch_episodes,
    inputs=(CLOCK_COMPARISON, EPISODE_MESSAGES, EPISODES),
    scope=MATCHING,
)

UNIQUE_PAIRS = DerivedTable(
    TableLayout(
        "unique_pairs",
        build_schema(
            {
                TIME: TIMESTAMP,
                "regime": STRING,
                "binanceSymbol": STRING,
                "binanceSequence": BIGINT,
                **_BINANCE_CLOCK_COLUMNS,
                "binance_value": DOUBLE,
                "kucoinSequence_re": BIGINT,
                "kucoinReceptionTimeMicro": BIGINT,
                "kucoin_value_re": DOUBLE,
                "kucoin_lag_micro": BIGINT,
                "kucoinSequence_ext": BIGINT,
                "kucoinExtractionTimeMicro": BIGINT,
                "kucoin_value_ext": DOUBLE,
            }
        ),
        cluster_by=("binanceSymbol", "regime"),
    ),
    lambda analysis: pair_messages(
        analysis.ticks(of=MATCHED_MESSAGES), analysis.settings
    ),
    feeds=tuple(FEEDS),
    scope=MATCHED_MESSAGES,
)

FULL_ANALYSIS = (
    BINANCE_TIMING,
    KUCOIN_TIMING,
    EPISODE_MESSAGES,
    EPISODES,
    PERSISTENT_RUN_QUANTILES,
    STREAM_METRICS,
    MATCH_RECEPTION,
    MATCH_EXTRACTION,
    CLOCK_COMPARISON,
    RELATIVE_TIMING,
    RELATIVE_DECILES,
    DISLOCATION_MISMATCH,
    MISMATCH_EPISODES,
)
SUMMARY_TABLES = tuple(table for table in FULL_ANALYSIS if table.summary)
DETAIL_TABLES = tuple(table for table in FULL_ANALYSIS if not table.summary)


def store_all(analysis: Analysis, tables: Sequence[DerivedTable]) -> None:
    """Store the tables in dependency order, building independent tables concurrently."""
    analysis.check_inputs(tables)
    with analysis.tasks_for(*tables):
        # Detect hot keys up front so that all tables share the cached results.
        if KUCOIN_TIMING in tables:
            analysis.crowded_minutes(KUCOIN_TIMING)
        if EPISODES in tables:
            analysis.crowded_hours(KUCOIN_TIMING)
        if MATCH_RECEPTION in tables:
            analysis.crowded_chunks()
        for depth in sorted({table.depth for table in tables}):
            tables_at_depth = [table for table in tables if table.depth == depth]
            run_concurrently(analysis.spark, analysis.store, tables_at_depth)


def store_missing(
    analysis: Analysis, tables: Sequence[DerivedTable] = FULL_ANALYSIS
) -> None:
    """Store the tables that are missing or stale."""
    store_all(analysis, [table for table in tables if not analysis.is_stored(table)])


def update_summaries(analysis: Analysis) -> None:
    """Refresh the summaries that are out of sync with their stored inputs."""
    stale_tables = [table for table in SUMMARY_TABLES if not analysis.is_abreast(table)]
    run_concurrently(analysis.spark, analysis.summarize, stale_tables)


def compute_table_extents(analysis: Analysis) -> DataFrame:
    """Return the stored row count and min/max timestamp of each table in ``FULL_ANALYSIS``."""
    names = explode_constants([table.name for table in FULL_ANALYSIS], "string")
    table_names_df = analysis.spark.range(1, numPartitions=1).select(
        names.alias("table_name")
    )
    timestamps_df = union_all(
        analysis.stored(table).select(F.lit(table.name).alias("table_name"), TIME)
        for table in FULL_ANALYSIS
    )
    return (
        timestamps_df.unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count(TIME).alias("row_count"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )


def union_feed_timings(analysis: Analysis) -> DataFrame:
    """Return the union of the Binance and KuCoin timing tables."""
    return analysis.rows(BINANCE_TIMING).unionByName(analysis.rows(KUCOIN_TIMING))


def union_feed_lags(analysis: Analysis) -> DataFrame:
    """Return the rows of ``union_feed_timings`` without the columns that require sorting ticks."""

    def select_lags(timing_table: DerivedTable) -> DataFrame:
        df = analysis.written(timing_table)
        if df is None:
            df = prepare_timing_ticks(
                analysis.ticks(*timing_table.feeds, of=SESSION), analysis.settings
            )
        return df.select(
            TIME, *STREAM_KEY, "regime", "minute_bucket", RECEPTION, "lag_micro"
        )

    return select_lags(BINANCE_TIMING).unionByName(select_lags(KUCOIN_TIMING))
