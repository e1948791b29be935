"""Views of the price streams, as consumers would see them under either clock."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, CLOCKS, EXTRACTION, KUCOIN, RECEPTION
from twinclock.functions.prices import gap_bps, is_finite
from twinclock.functions.shapes import explode_variants
from twinclock.functions.ticks import instrument, is_matchable
from twinclock.functions.time import floor_to
from twinclock.operators.asof import asof_join, explode_time_blocks
from twinclock.operators.ordered import (
    last_non_null,
    build_ordered_groups,
    row_position,
)
from twinclock.plans.messages import deduplicate_messages, get_price_messages
from twinclock.settings import DEFAULT_SETTINGS, HOUR, MINUTE, SECOND, Settings
from twinclock.sources.scratch import stage

BOOK_METRICS = ("spread", "book_imbalance")


def explode_by_clock(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per non-null clock, adding ``clock`` and its timestamp ``at``."""
    clocks = {clock: {"at": F.col(column)} for clock, column in CLOCKS.items()}
    return messages.select("*", explode_variants("clock", clocks)).where(
        F.col("at").isNotNull()
    )


def join_last_known_prices(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """As-of join each Binance tick to the latest KuCoin tick received, with no staleness limit."""
    prices = ticks.where(F.col("name") == settings.metric).select(
        "exchange", instrument().alias("binanceSymbol"), "sequence", RECEPTION, "value"
    )
    pairs = asof_join(
        prices.where(F.col("exchange") == BINANCE),
        prices.where(F.col("exchange") == KUCOIN),
        keys=["binanceSymbol"],
        partners={"partner": RECEPTION},
        fields=["sequence", "value", RECEPTION],
        bucket=MINUTE,
    )
    kucoin_match = F.col("partner")
    return pairs.select(
        "binanceSymbol",
        F.col("sequence").alias("binanceSequence"),
        F.col(RECEPTION).alias("binanceReceptionTimeMicro"),
        F.col("value").alias("binance_value"),
        kucoin_match["sequence"].alias("kucoinSequence"),
        kucoin_match[RECEPTION].alias("kucoinReceptionTimeMicro"),
        kucoin_match["value"].alias("kucoin_value"),
        (F.col(RECEPTION) - kucoin_match[RECEPTION]).alias("age_micro"),
    )


def merged_tape(ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Number both exchanges' messages per instrument under each clock; KuCoin sorts first on ties."""
    extracted_ticks = ticks.where(
        is_matchable(settings.metric) & F.col(EXTRACTION).isNotNull()
    )
    id_cols = ["exchange", "symbol", "sequence", RECEPTION]
    tape = stage(
        deduplicate_messages(extracted_ticks).select(*id_cols, EXTRACTION)
    ).withColumns(
        {"normalizedSymbol": instrument(), "is_binance": F.col("exchange") == BINANCE}
    )
    tiebreakers = ["is_binance", "sequence", "symbol"]
    sort_orders = {
        "position_re": [RECEPTION, *tiebreakers],
        "position_ext": [EXTRACTION, *tiebreakers, RECEPTION],
    }
    for name, sort_cols in sort_orders.items():
        instrument_groups = build_ordered_groups(
            tape, ["normalizedSymbol"], sort_cols, bucket=MINUTE
        )
        tape = instrument_groups.scan(**{name: row_position()}).rows
    displacement = F.col("position_ext") - F.col("position_re")
    return tape.select(
        "normalizedSymbol", *id_cols, *sort_orders, displacement.alias("displacement")
    )


def build_book_snapshots(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    metrics: Sequence[str] = BOOK_METRICS,
) -> DataFrame:
    """Enrich each price message with the latest finite value and age of each order book metric."""
    messages = (
        deduplicate_messages(ticks.where(F.col("name").isin(settings.metric, *metrics)))
        .select("exchange", "symbol", "name", "sequence", RECEPTION, "value")
        .withColumn("is_price", F.col("name") == settings.metric)
        .where(F.col("is_price") | is_finite(F.col("value")))
    )
    book_groups = build_ordered_groups(
        stage(messages),
        ["symbol", "exchange"],
        [RECEPTION, "is_price", "sequence"],
        bucket=MINUTE,
    )
    observation = F.struct("value", RECEPTION)
    forward_filled = book_groups.scan(
        **{
            name: last_non_null(F.when(F.col("name") == name, observation))
            for name in metrics
        }
    )
    columns = [
        "exchange",
        "symbol",
        "sequence",
        RECEPTION,
        F.col("value").alias(settings.metric),
    ]
    for name in metrics:
        columns.append(F.col(name)["value"].alias(name))
        columns.append(
            (F.col(RECEPTION) - F.col(name)[RECEPTION]).alias(f"{name}_age_micro")
        )
    return forward_filled.rows.where("is_price").select(*columns)


def build_ohlc_bars(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS, bar_interval: int = SECOND
) -> DataFrame:
    """Aggregate prices into open, high, low and close bars for each symbol and clock."""
    bar_start = F.timestamp_micros(floor_to(F.col("at"), bar_interval)).alias(
        "bar_start"
    )
    sort_key = F.struct("at", "sequence", RECEPTION, "value")
    return (
        explode_by_clock(get_price_messages(ticks, settings))
        .groupBy(bar_start, "clock", "exchange", "symbol")
        .agg(
            F.struct(
                F.min(sort_key)["value"].alias("open_price"),
                F.max("value").alias("high_price"),
                F.min("value").alias("low_price"),
                F.max(sort_key)["value"].alias("close_price"),
                F.count("*").alias("message_count"),
            ).alias("bar")
        )
        .select("clock", "exchange", "symbol", "bar_start", "bar.*")
    )


def _ceil_to_second(time: Column) -> Column:
    """Round a microsecond timestamp up to a whole second."""
    return floor_to(time + (SECOND - 1), SECOND)


def build_dislocation_grid(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS, max_age: int = 30 * SECOND
) -> DataFrame:
    """Sample the price gap at each second of the session where both prices are under ``max_age`` old.

    Only an exchange's latest message as of each second matters, so the messages are downsampled
    to those first. Each price update is then forward-filled until it is replaced or expires.
    """
    session = settings.session
    clock_time = F.col("at")
    second = F.col("second")
    sides = {"binance": BINANCE, "kucoin": KUCOIN}
    quote = F.struct("at", "sequence", RECEPTION, "symbol", "value")
    quotes = {
        side: F.when(F.col("exchange") == exchange, quote)
        for side, exchange in sides.items()
    }
    price_updates = (
        explode_by_clock(
            get_price_messages(ticks.where(is_matchable(settings.metric)), settings)
        )
        .where((clock_time > session.start - max_age) & (clock_time < session.end))
        .groupBy(
            _ceil_to_second(clock_time).alias("second"),
            "clock",
            instrument().alias("normalizedSymbol"),
        )
        .agg(*[F.max(quotes[side]).alias(side) for side in sides])
        .withColumn("hour", explode_time_blocks(second, max_age, HOUR))
    )
    # Each hourly window partition has at most one row per second.
    hour_window = Window.partitionBy("normalizedSymbol", "clock", "hour").orderBy(
        second
    )
    forward_filled = price_updates.withColumns(
        {side: F.last(side, ignorenulls=True).over(hour_window) for side in sides}
        | {"next_change": F.lead(second).over(hour_window)}
    )
    valid_from = _ceil_to_second(
        F.greatest(second, F.col("hour"), F.lit(session.start))
    )
    expiry = F.least("binance.at", "kucoin.at") + max_age
    valid_until = F.least(
        "next_change", expiry, F.col("hour") + HOUR, F.lit(session.end)
    )
    return (
        forward_filled.where(
            F.col("binance").isNotNull()
            & F.col("kucoin").isNotNull()
            & (valid_from < valid_until)
        )
        .withColumn(
            "point",
            F.explode(
                F.sequence(valid_from, valid_until - 1, F.lit(SECOND).cast("long"))
            ),
        )
        .select(
            "clock",
            "normalizedSymbol",
            F.timestamp_micros("point").alias("grid_time"),
            *[F.col(side)["value"].alias(f"{side}_value") for side in sides],
            gap_bps(F.col("binance.value"), F.col("kucoin.value")).alias(
                "dislocation_bps"
            ),
        )
    )
