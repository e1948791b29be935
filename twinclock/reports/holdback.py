"""Latency versus accuracy for a live consumer that delays Binance prices until KuCoin catches up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import BINANCE, EXTRACTION, RECEPTION
from twinclock.functions.prices import gap_bps, is_valid_price
from twinclock.functions.shapes import explode_constants
from twinclock.functions.ticks import is_matchable
from twinclock.functions.time import regime
from twinclock.operators.lookback import find_last_within_limit
from twinclock.operators.ordered import (
    last_non_null,
    build_ordered_groups,
    running_aggregate,
)
from twinclock.plans.matching import (
    INSTRUMENT_CHUNK_KEYS,
    crowded_chunks,
    explode_ticks_to_chunks,
)
from twinclock.plans.messages import deduplicate_messages
from twinclock.settings import DEFAULT_SETTINGS, Settings
from twinclock.sources.scratch import stage

WAITS_MICRO = (0, 1_000, 10_000, 100_000, 1_000_000)


def _with_latest_kucoin_message(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Forward-fill the ordinal (``number``) and payload of the latest KuCoin message within each chunk."""
    messages = deduplicate_messages(ticks.where(is_matchable(settings.metric)))
    chunked = explode_ticks_to_chunks(messages, settings).withColumn(
        "seeks", F.col("exchange") == BINANCE
    )
    is_candidate = ~F.col("seeks")
    order_by = [RECEPTION, "seeks", "sequence", "symbol"]
    groups = build_ordered_groups(
        chunked, INSTRUMENT_CHUNK_KEYS, order_by, crowd=crowded_chunks(ticks, settings)
    )
    return groups.scan(
        number=running_aggregate(F.sum, is_candidate.cast("long")),
        partner=last_non_null(F.when(is_candidate, F.struct(EXTRACTION, "value"))),
    ).rows.select(
        *INSTRUMENT_CHUNK_KEYS,
        regime(settings.regime_cut).alias("regime"),
        *["seeks", "number", "partner", EXTRACTION],
    )


def compute_holdback_tradeoff(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    waits: Sequence[int] = WAITS_MICRO,
) -> DataFrame:
    """For each wait, count the reception-clock matches extracted in time and measure the price error.

    After waiting, a consumer uses the most recently received candidate extracted so far. This
    fallback lookup is only needed for pairs whose true match is still queued.
    """
    messages = stage(
        _with_latest_kucoin_message(ticks, settings).dropna(
            subset=["partner", EXTRACTION]
        )
    )
    pairs = messages.where("seeks").withColumn(
        "wait_micro", explode_constants(waits, "long")
    )
    deadline = F.col(EXTRACTION) + F.col("wait_micro")
    true_match = F.col("partner")
    live_match = F.col("payload")
    pairs = pairs.withColumns(
        {
            "limit": deadline,
            "recovered": F.coalesce(true_match[EXTRACTION] <= deadline, F.lit(False)),
        }
    )
    candidates = messages.where(~F.col("seeks")).select(
        *INSTRUMENT_CHUNK_KEYS,
        "number",
        F.col(EXTRACTION).alias("value"),
        true_match.alias("payload"),
    )
    fallback_pairs = find_last_within_limit(
        pairs.where(~F.col("recovered")), candidates, INSTRUMENT_CHUNK_KEYS
    )
    prices = true_match["value"], live_match["value"]
    abs_error_bps = F.when(
        is_valid_price(prices[0]) & is_valid_price(prices[1]), F.abs(gap_bps(*prices))
    )
    return (
        fallback_pairs.unionByName(
            pairs.where("recovered").withColumn("payload", true_match)
        )
        .groupBy(
            F.col("normalizedSymbol").alias("binanceSymbol"), "regime", "wait_micro"
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if("recovered").alias("recovered_count"),
            F.count_if(live_match.isNull()).alias("unmatched_count"),
            F.count_if(prices[0] != prices[1]).alias("mismatch_count"),
            F.avg(abs_error_bps).alias("mean_abs_error_bps"),
        )
    )
