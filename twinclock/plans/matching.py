"""Cross-exchange as-of matching: pair each price with the latest one from the other exchange.

Event time is divided into chunks, and a tick is matched within its own chunk or the previous
one. Candidates are therefore replicated into the next chunk, which makes each (instrument, chunk)
group independent, so groups can be matched in parallel or selectively.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import (
    BINANCE,
    CLOCKS,
    EXTRACTION,
    KUCOIN,
    RECEPTION,
    TIME,
    side_clock_column,
)
from twinclock.counted import COPIES, as_right_side, multiply_counts
from twinclock.functions.prices import mismatch
from twinclock.functions.ticks import clamped_lag, instrument, is_matchable
from twinclock.functions.time import during, floor_to, regime
from twinclock.operators.asof import (
    asof_join,
    asof_join_ties,
    explode_time_blocks,
    forward_fill_ties,
)
from twinclock.operators.heavy_hitters import find_heavy_hitters
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    get_max_group_rows,
)
from twinclock.plans.messages import deduplicate_messages
from twinclock.settings import DEFAULT_SETTINGS, HOUR, Period, Settings

INSTRUMENT_CHUNK_KEYS = ["chunk", "normalizedSymbol"]

_SEQUENCE_KEYS = ["binanceSequence", "binanceSymbol"]


def chunk_start(settings: Settings) -> Column:
    """Return the start, in microseconds, of the chunk containing a row's event time."""
    return floor_to(F.unix_micros(TIME), settings.chunk, settings.matching.start)


def required_tick_period(period: Period, settings: Settings) -> Period:
    """Return the event-time range needed to match a period: its chunks plus the previous one."""
    aligned = period.widened(settings.chunk, settings.matching.start)
    lookback = settings.chunk if aligned.start > settings.matching.start else 0
    return Period(aligned.start - lookback, aligned.end)


def _filter_exchange_ticks(
    ticks: DataFrame, exchange: str, settings: Settings
) -> DataFrame:
    is_eligible = (F.col("exchange") == exchange) & (F.col("name") == settings.metric)
    return ticks.where(is_eligible & during(settings.matching)).withColumn(
        "normalizedSymbol", instrument()
    )


def _chunk_exchange_ticks(
    ticks: DataFrame, exchange: str, settings: Settings
) -> DataFrame:
    return _filter_exchange_ticks(ticks, exchange, settings).withColumn(
        "chunk", chunk_start(settings)
    )


def _candidates(ticks: DataFrame, exchange: str, settings: Settings) -> DataFrame:
    chunks = explode_time_blocks(
        F.unix_micros(TIME), settings.chunk, settings.chunk, settings.matching.start
    )
    return _filter_exchange_ticks(ticks, exchange, settings).withColumn("chunk", chunks)


def _filter_to_chunks(df: DataFrame, chunks: DataFrame | None) -> DataFrame:
    return df if chunks is None else df.join(chunks, INSTRUMENT_CHUNK_KEYS, "left_semi")


def _include_previous_chunks(chunks: DataFrame, settings: Settings) -> DataFrame:
    return chunks.withColumn(
        "chunk", F.explode(F.array("chunk", F.col("chunk") - settings.chunk))
    )


def explode_ticks_to_chunks(
    ticks: DataFrame, settings: Settings, right_exchange: str = KUCOIN
) -> DataFrame:
    """Explode the ticks of both exchanges into one row per instrument chunk they participate in."""
    horizon = F.when(F.col("exchange") == right_exchange, settings.chunk).otherwise(0)
    chunks = explode_time_blocks(
        F.unix_micros(TIME), horizon, settings.chunk, settings.matching.start
    )
    eligible_ticks = ticks.where(
        is_matchable(settings.metric) & during(settings.matching)
    )
    return eligible_ticks.withColumn("normalizedSymbol", instrument()).withColumn(
        "chunk", chunks
    )


def find_affected_chunks(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the instrument chunks whose matches may change if these ticks are added or removed."""
    return (
        explode_ticks_to_chunks(ticks, settings)
        .select(*INSTRUMENT_CHUNK_KEYS)
        .distinct()
    )


def crowded_chunks(ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> HotKeys:
    return find_hot_keys(
        explode_ticks_to_chunks(ticks, settings), INSTRUMENT_CHUNK_KEYS
    )


def _side_columns(side: str, clock: str, prefix: str = "") -> list[Column]:
    return [
        F.col(f"{prefix}sequence").alias(f"{side}Sequence"),
        F.col(prefix + CLOCKS[clock]).alias(side_clock_column(side, clock)),
        F.col(f"{prefix}value").alias(f"{side}_value"),
    ]


def _match_within_partitions(
    chunked_ticks: DataFrame, clock: str, in_ranges: bool = False
) -> DataFrame:
    # Include both clock columns so that Spark can reuse one shuffle for both matches.
    is_left = (F.col("exchange") == BINANCE).alias("seeks")
    # Adding zero normalizes -0.0 to 0.0, so it does not matter which duplicate tick is kept.
    value = (F.col("value") + 0.0).alias("value")
    projected = chunked_ticks.select(
        *INSTRUMENT_CHUNK_KEYS, TIME, "sequence", *CLOCKS.values(), value, is_left
    )
    keys = INSTRUMENT_CHUNK_KEYS
    partitioned = projected.repartition(*INSTRUMENT_CHUNK_KEYS)
    if in_ranges:
        keys = [*keys, "hour"]
        hourly = projected.withColumn("hour", floor_to(F.col("chunk"), HOUR))
        partitioned = hourly.repartitionByRange("hour", "normalizedSymbol", "chunk")
    fields = ["sequence", CLOCKS[clock], "value"]
    return forward_fill_ties(partitioned, keys, CLOCKS[clock], "seeks", fields).select(
        *INSTRUMENT_CHUNK_KEYS,
        TIME,
        *_side_columns("binance", clock),
        *_side_columns("kucoin", clock, "partner."),
        COPIES,
    )


def _match_hot_keys(
    ticks: DataFrame, clock: str, settings: Settings, crowd: HotKeys
) -> DataFrame:
    binance = crowd.members(_chunk_exchange_ticks(ticks, BINANCE, settings))
    kucoin = _filter_to_chunks(
        _chunk_exchange_ticks(ticks, KUCOIN, settings),
        _include_previous_chunks(crowd.groups, settings),
    )
    return asof_join_ties(
        binance.select(*INSTRUMENT_CHUNK_KEYS, TIME, *_side_columns("binance", clock)),
        kucoin.select(*INSTRUMENT_CHUNK_KEYS, *_side_columns("kucoin", clock)),
        INSTRUMENT_CHUNK_KEYS,
        side_clock_column("binance", clock),
        side_clock_column("kucoin", clock),
        block=settings.chunk,
        crowd=crowd,
    )


def _with_match_labels(matches: DataFrame, settings: Settings) -> DataFrame:
    return matches.withColumns(
        {
            "binanceSymbol": F.col("normalizedSymbol"),
            "regime": regime(settings.regime_cut),
            "name": F.lit(settings.metric),
        }
    )


def match_ticks(
    ticks: DataFrame,
    clock: str,
    settings: Settings = DEFAULT_SETTINGS,
    chunks: DataFrame | None = None,
    crowd: HotKeys | None = None,
) -> DataFrame:
    """Pair each Binance tick with the latest KuCoin ticks under one clock.

    Each tied candidate produces a row, and an unmatched tick keeps one row with null KuCoin
    columns. The result is a counted DataFrame. Matching takes one scan and one shuffle; only
    skewed chunks that would overload a task are split and matched with a join instead.

    Args:
        clock: ``"reception"`` or ``"extraction"``.
        chunks: match only these instrument chunks, as returned by ``find_affected_chunks``.
        crowd: precomputed hot keys from ``crowded_chunks`` for those chunks, if available.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {sorted(CLOCKS)}, not {clock!r}")
    chunked_ticks = _filter_to_chunks(explode_ticks_to_chunks(ticks, settings), chunks)
    if crowd is None:
        crowd = find_hot_keys(chunked_ticks, INSTRUMENT_CHUNK_KEYS)
    matches = _match_within_partitions(crowd.others(chunked_ticks), clock)
    if crowd:
        matches = matches.unionByName(_match_hot_keys(ticks, clock, settings, crowd))
    return _with_match_labels(matches, settings)


def match_range_partitioned(
    ticks: DataFrame, clock: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match ticks with no skewed chunks, range-partitioning by hour, instrument and chunk.

    If no chunk crosses an hour boundary, the table write can reuse the matching shuffle.
    """
    matches = _match_within_partitions(
        explode_ticks_to_chunks(ticks, settings), clock, in_ranges=True
    )
    return _with_match_labels(matches, settings)


def select_sequence_numbers(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select the sequence number and instrument of each Binance tick eligible for matching."""
    return (
        _filter_exchange_ticks(ticks, BINANCE, settings)
        .select("sequence", "symbol")
        .toDF(*_SEQUENCE_KEYS)
    )


def find_hot_sequence_numbers(df: DataFrame, expected_rows: int) -> HotKeys:
    """Find sequence numbers so frequent that their join fan-out would overload a task."""
    (sequence_column, *keys), threshold = _SEQUENCE_KEYS, isqrt(
        get_max_group_rows(df.sparkSession)
    )
    return find_heavy_hitters(df, sequence_column, keys, threshold, expected_rows)


def compare_clocks(
    by_reception: DataFrame,
    by_extraction: DataFrame,
    hot_keys: HotKeys = NO_HOT_KEYS,
    same_ticks: bool = False,
) -> DataFrame:
    """Full outer join the counted reception and extraction matches on sequence number.

    A sequence number present on only one side keeps its rows, with nulls for the other side.

    Args:
        hot_keys: the result of ``find_hot_sequence_numbers``. These keys are salted across all tasks.
        same_ticks: both sides were matched from the same ticks, so neither has unmatched keys.
    """
    join_keys = [*_SEQUENCE_KEYS, "regime", "name"]

    def select_side(matches: DataFrame, clock: str, suffix: str) -> DataFrame:
        side_columns = (TIME, "binance_value", "kucoin_value", "kucoinSequence")
        clock_columns = side_clock_column("binance", clock), side_clock_column(
            "kucoin", clock
        )
        suffixed = [F.col(name).alias(name + suffix) for name in side_columns]
        return matches.select(*join_keys, *clock_columns, *suffixed, COPIES)

    left = select_side(by_reception, "reception", "_re")
    right = as_right_side(select_side(by_extraction, "extraction", "_ext"))
    joined = hot_keys.others(left).join(right, join_keys)
    if hot_keys:
        # The inputs are small but the fan-out is large, so AQE would not split these partitions.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salts = F.pmod(F.hash("*"), F.lit(num_partitions)), F.explode(
            F.sequence(F.lit(0), F.lit(num_partitions - 1))
        )
        salted_left, replicated_right = (
            hot_keys.members(side)
            .withColumn("_salt", salt)
            .repartition(num_partitions, *join_keys, "_salt")
            for side, salt in zip((left, right), salts)
        )
        joined = joined.unionByName(
            salted_left.join(replicated_right, [*join_keys, "_salt"]).drop("_salt")
        )
    if not same_ticks:
        for side, other in ((left, right), (right, left)):
            joined = joined.unionByName(
                side.join(other, join_keys, "left_anti"), allowMissingColumns=True
            )
    time_columns = f"{TIME}_re", f"{TIME}_ext"
    return (
        multiply_counts(joined)
        .withColumn(TIME, F.coalesce(*time_columns))
        .drop(*time_columns)
    )


def _with_both_partners(
    ticks: DataFrame,
    left_exchange: str,
    right_exchange: str,
    settings: Settings,
    chunks: DataFrame | None,
) -> DataFrame:
    """Return the left exchange's messages with one as-of match per clock: ``re`` and ``ext``."""
    # Counting raw ticks avoids a second deduplication and can only overestimate group sizes.
    hot_keys = find_hot_keys(
        explode_ticks_to_chunks(ticks, settings, right_exchange), INSTRUMENT_CHUNK_KEYS
    )
    messages = deduplicate_messages(ticks.where(is_matchable(settings.metric)))
    return asof_join(
        _filter_to_chunks(
            _chunk_exchange_ticks(messages, left_exchange, settings), chunks
        ),
        _filter_to_chunks(_candidates(messages, right_exchange, settings), chunks),
        INSTRUMENT_CHUNK_KEYS,
        partners={"re": RECEPTION, "ext": EXTRACTION},
        fields=["sequence", RECEPTION, "symbol", EXTRACTION, "value"],
        crowd=hot_keys,
    ).withColumn("regime", regime(settings.regime_cut))


def pair_messages(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Return exactly one row per Binance message, with its KuCoin match under each clock.

    Ticks are deduplicated first and ties resolve to the latest message, so there is no fan-out.
    """
    return _with_both_partners(ticks, BINANCE, KUCOIN, settings, chunks).select(
        TIME,
        "regime",
        F.col("normalizedSymbol").alias("binanceSymbol"),
        F.col("sequence").alias("binanceSequence"),
        F.col(RECEPTION).alias("binanceReceptionTimeMicro"),
        F.col(EXTRACTION).alias("binanceExtractionTimeMicro"),
        F.col("value").alias("binance_value"),
        F.col("re.sequence").alias("kucoinSequence_re"),
        F.col(f"re.{RECEPTION}").alias("kucoinReceptionTimeMicro"),
        F.col("re.value").alias("kucoin_value_re"),
        clamped_lag(f"re.{RECEPTION}", f"re.{EXTRACTION}").alias("kucoin_lag_micro"),
        F.col("ext.sequence").alias("kucoinSequence_ext"),
        F.col(f"ext.{EXTRACTION}").alias("kucoinExtractionTimeMicro"),
        F.col("ext.value").alias("kucoin_value_ext"),
    )


def pair_messages_reversed(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per KuCoin message, with its Binance match under each clock."""
    return _with_both_partners(ticks, KUCOIN, BINANCE, settings, None).select(
        F.col("symbol").alias("kucoinSymbol"),
        F.col("sequence").alias("kucoinSequence"),
        F.col(RECEPTION).alias("kucoinReceptionTimeMicro"),
        "regime",
        F.col("value").alias("kucoin_value"),
        F.col("re.sequence").alias("binanceSequence_re"),
        F.col("re.value").alias("binance_value_re"),
        F.col("ext.sequence").alias("binanceSequence_ext"),
        F.col("ext.value").alias("binance_value_ext"),
        mismatch(F.col("re.value"), F.col("ext.value")).alias("is_mismatch"),
    )
