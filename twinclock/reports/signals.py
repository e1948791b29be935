"""Trading signals derived from the cross-exchange price gap, evaluated under each clock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, KUCOIN, RECEPTION, side_clock_column
from twinclock.functions.prices import direction, gap_bps, is_valid_price
from twinclock.functions.shapes import explode_constants, explode_variants
from twinclock.functions.ticks import instrument, is_matchable
from twinclock.operators.asof import asof_join, explode_time_blocks
from twinclock.operators.ordered import (
    find_hot_keys,
    last_non_null,
    build_ordered_groups,
)
from twinclock.operators.runs import number_runs
from twinclock.plans.messages import get_price_messages
from twinclock.plans.scoring import INSTRUMENT_REGIME_KEYS
from twinclock.reports.prices import explode_by_clock
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, SECOND, Settings
from twinclock.sources.scratch import stage

THRESHOLDS_BPS = (1, 2, 5)
SPELL_THRESHOLD_BPS = 2
HORIZONS_MICRO = (1_000, 10_000, 100_000, 1_000_000)
SHIFTS_MICRO = (-20_000, -5_000, -1_000, 0, 1_000, 5_000, 20_000)

_PARTNER_PRICE_COLUMNS = {
    "reception": "kucoin_value_re",
    "extraction": "kucoin_value_ext",
}


def compute_signal_agreement(
    pairs: DataFrame, thresholds: Sequence[int] = THRESHOLDS_BPS
) -> DataFrame:
    """Cross-tabulate the signal under the reception clock with that under the extraction clock."""
    binance_price = F.col("binance_value")
    kucoin_price_re, kucoin_price_ext = map(F.col, _PARTNER_PRICE_COLUMNS.values())
    group_keys = [*INSTRUMENT_REGIME_KEYS, "threshold_bps"]
    counts = (
        pairs.where(
            is_valid_price(binance_price)
            & is_valid_price(kucoin_price_re)
            & is_valid_price(kucoin_price_ext)
        )
        .withColumns(
            {
                "re": gap_bps(binance_price, kucoin_price_re),
                "ext": gap_bps(binance_price, kucoin_price_ext),
            }
        )
        .withColumn("threshold_bps", explode_constants(thresholds, "int"))
        .groupBy(
            *group_keys,
            direction(F.col("re"), F.col("threshold_bps")).alias("signal_re"),
            direction(F.col("ext"), F.col("threshold_bps")).alias("signal_ext"),
        )
        .agg(F.count("*").alias("pair_count"))
    )
    total_pairs = F.sum("pair_count").over(Window.partitionBy(*group_keys))
    return counts.withColumn("pair_share", F.col("pair_count") / total_pairs)


def _compute_dislocations(pairs: DataFrame, threshold: float) -> DataFrame:
    """Compute each pair's price gap and direction under every clock where both prices are valid."""
    clocks = {
        clock: {
            "at": F.col(side_clock_column("binance", clock)),
            "partner": F.col(price_col),
        }
        for clock, price_col in _PARTNER_PRICE_COLUMNS.items()
    }
    return (
        pairs.select("*", explode_variants("clock", clocks))
        .where(
            is_valid_price(F.col("binance_value")) & is_valid_price(F.col("partner"))
        )
        .withColumn("gap", gap_bps(F.col("binance_value"), F.col("partner")))
        .withColumn("direction", direction(F.col("gap"), threshold))
    )


def find_dislocation_spells(
    pairs: DataFrame, threshold: float = SPELL_THRESHOLD_BPS, max_time_gap: int = SECOND
) -> DataFrame:
    """Find runs of consecutive pairs whose price gap breaches ``threshold`` in the same direction."""
    group_keys = ["clock", "binanceSymbol"]
    sort_cols = ["at", "binanceSequence", "binanceReceptionTimeMicro"]
    dislocations = stage(
        _compute_dislocations(pairs, threshold).select(
            *group_keys, *sort_cols, "gap", "direction"
        )
    )
    instrument_groups = build_ordered_groups(
        dislocations, group_keys, sort_cols, bucket=MINUTE
    )
    return (
        number_runs(instrument_groups, "direction", "spell_id", max_step=max_time_gap)
        .rows.groupBy(*group_keys, "spell_id", "direction")
        .agg(
            F.min("at").alias("start_micro"),
            F.max("at").alias("end_micro"),
            F.count("*").alias("pair_count"),
            F.max(F.abs("gap")).alias("peak_bps"),
        )
    )


def _get_exchange_prices(
    ticks: DataFrame, exchange: str, settings: Settings
) -> DataFrame:
    prices = get_price_messages(ticks.where(F.col("exchange") == exchange), settings)
    return prices.withColumn("binanceSymbol", instrument())


def compute_markouts(
    pairs: DataFrame,
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    threshold: float = SPELL_THRESHOLD_BPS,
    horizons: Sequence[int] = HORIZONS_MICRO,
) -> DataFrame:
    """Summarize KuCoin price moves at each horizon after a signal; positive means towards Binance."""
    signal_keys = ["at", "clock", *INSTRUMENT_REGIME_KEYS, "direction"]
    signals = stage(
        _compute_dislocations(pairs, threshold)
        .where(F.col("direction") != 0)
        .select(*signal_keys)
    )
    lookups = signals.withColumn(
        "horizon", explode_constants([0, *horizons], "long")
    ).withColumn(RECEPTION, F.col("at") + F.col("horizon"))
    fields = ["sequence", "symbol", "value"]
    kucoin_prices = stage(
        _get_exchange_prices(ticks, KUCOIN, settings).select(
            "binanceSymbol", RECEPTION, *fields
        )
    )
    horizon_prices = asof_join(
        lookups,
        kucoin_prices,
        ["binanceSymbol"],
        {"price": RECEPTION},
        fields,
        bucket=MINUTE,
    )

    def price_at_horizon(horizon: int):
        return F.max(F.when(F.col("horizon") == horizon, F.col("price.value")))

    markout_structs = [
        F.struct(
            F.lit(horizon).cast("long").alias("horizon_micro"),
            (
                F.col("direction")
                * gap_bps(price_at_horizon(horizon), price_at_horizon(0))
            ).alias("markout"),
        )
        for horizon in horizons
    ]
    # Signals with the same time and direction have the same markouts, so they share one weighted row.
    weight = F.col("weight")
    markout = F.col("markout")
    has_start_price = (F.col("horizon") == 0) & F.col("price").isNotNull()
    return (
        horizon_prices.groupBy(*signal_keys)
        .agg(
            F.count_if(has_start_price).alias("weight"),
            F.array(*markout_structs).alias("moves"),
        )
        .where(weight > 0)
        .select("clock", "regime", weight, F.inline("moves"))
        .groupBy("clock", "regime", "horizon_micro")
        .agg(
            F.sum(weight).alias("signal_count"),
            F.sum(F.when(markout > 0, weight).otherwise(0)).alias("win_count"),
            F.sum(F.when(markout < 0, weight).otherwise(0)).alias("loss_count"),
            (F.sum(markout * weight) / F.sum(weight)).alias("mean_markout_bps"),
        )
    )


def compute_lead_lag(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    shifts: Sequence[int] = SHIFTS_MICRO,
    max_age: int = SECOND,
) -> DataFrame:
    """Compute the mean absolute price gap per Binance time shift; it is smallest at the true delay.

    KuCoin prices are replicated to every minute bucket where they could match a shifted Binance
    price. Each price is therefore shuffled once per clock, and the shifts are exploded only in
    the partition where it is matched.
    """
    clock_time = F.col("at")
    is_binance = F.col("exchange") == BINANCE
    partition_keys = ["minute", "binanceSymbol", "clock"]

    def assign_minute_buckets(df: DataFrame) -> DataFrame:
        range_start = F.when(is_binance, clock_time).otherwise(clock_time - max(shifts))
        range_length = F.when(is_binance, 0).otherwise(
            max_age + max(shifts) - min(shifts)
        )
        clock_rows = explode_by_clock(df.withColumn("binanceSymbol", instrument()))
        return clock_rows.withColumn(
            "minute", explode_time_blocks(range_start, range_length, MINUTE)
        )

    ticks = ticks.where(is_matchable(settings.metric))
    hot_keys = find_hot_keys(assign_minute_buckets(ticks), partition_keys)
    prices = assign_minute_buckets(get_price_messages(ticks, settings))
    row_shifts = (
        F.when(is_binance, F.lit(list(shifts)))
        .otherwise(F.lit([0]))
        .cast("array<long>")
    )
    shifted_prices = (
        (prices if hot_keys else prices.repartition(*partition_keys))
        .withColumn("shift_micro", F.explode(row_shifts))
        .withColumns({"at": clock_time + F.col("shift_micro"), "seeks": is_binance})
    )
    pairs = (
        build_ordered_groups(
            shifted_prices,
            partition_keys,
            ["at", "seeks", "sequence", RECEPTION, "symbol"],
            crowd=hot_keys,
        )
        .scan(partner=last_non_null(F.when(~is_binance, F.struct(clock_time, "value"))))
        .rows.where(is_binance)
    )
    gap = gap_bps(F.col("value"), F.col("partner.value"))
    return (
        pairs.where(clock_time - F.col("partner.at") <= max_age)
        .groupBy("clock", "binanceSymbol", "shift_micro")
        .agg(F.count("*").alias("pair_count"), F.avg(F.abs(gap)).alias("mean_abs_bps"))
    )
