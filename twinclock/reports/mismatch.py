"""Reports on price mismatches between the two clocks: frequency, magnitude and timing conditions.

Scored and linked pairs store duplicates as one row with a count, so a burst of duplicates costs
no more than a single tick.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import CALM, HIGH
from twinclock.counted import COPIES, weighted_count, weighted_mean
from twinclock.functions.shapes import explode_constants, explode_variants
from twinclock.functions.time import int_div
from twinclock.operators.quantiles import (
    exact_quantile,
    build_histogram,
    build_weighted_points,
)
from twinclock.plans.scoring import (
    INSTRUMENT_REGIME_KEYS,
    RELATIVE_MEASURES,
    clock_error,
    is_fresh,
    is_mismatch,
    partner_age,
)
from twinclock.plans.summaries import is_persistent
from twinclock.settings import DEFAULT_SETTINGS, Settings

FRESHNESS_FACTORS = (1, 2, 5, 10, 20, 50, 100)
ERROR_QUANTILES = {"p05_bps": 0.05, "p50_bps": 0.5, "p95_bps": 0.95}


def _count_mismatches() -> Column:
    return weighted_count(F.col("is_mismatch") == 1)


def _count_sign_flips() -> Column:
    """Count sign flips among the pairs that have both KuCoin prices."""
    return weighted_count(F.col("is_mismatch").isNotNull() & (F.col("sign_flip") == 1))


def compute_mismatch_rates(scored_pairs: DataFrame) -> DataFrame:
    """Compute mismatch and sign flip rates of fresh pairs, per instrument, per regime and overall.

    A strict flip requires gaps of opposite signs, whereas ``sign_flip`` also counts zeros and nulls.
    """
    level = (
        F.when(F.grouping("regime") == 1, "all")
        .when(F.grouping("binanceSymbol") == 1, "regime")
        .otherwise("symbol")
    )
    sign_product = F.signum("mid_price_dislocation_bps_re") * F.signum(
        "mid_price_dislocation_bps_ext"
    )
    metrics = {
        "pair_count": weighted_count(),
        "mismatch_rate": _count_mismatches() / weighted_count(),
        "sign_flip_rate": _count_sign_flips() / weighted_count(),
        "strict_flip_rate": weighted_count(sign_product < 0) / weighted_count(),
        "mean_abs_error_bps": weighted_mean(F.abs("error_bps")),
        "max_abs_error_bps": F.max(F.abs("error_bps")),
    }
    return (
        scored_pairs.rollup("regime", "binanceSymbol")
        .agg(
            level.alias("level"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("level", "regime", "binanceSymbol", *metrics)
    )


def compute_rates_by_decile(scored_pairs: DataFrame) -> DataFrame:
    """Compute mismatch and sign flip rates by per-instrument decile of lag and distortion differences."""
    measures = {
        measure: {"difference": F.col(measure)} for measure in RELATIVE_MEASURES
    }
    histogram = build_histogram(
        scored_pairs.select("*", explode_variants("measure", measures)),
        [*INSTRUMENT_REGIME_KEYS, "measure"],
        "difference",
        _count_mismatches().alias("mismatches"),
        _count_sign_flips().alias("flips"),
        count=weighted_count(),
        costly=True,
    )
    # A value exceeds the k-th decile boundary if and only if at least k/10 of the rows are below it.
    decile_index = int_div((F.col("rank") - F.col("weight")) * 10, F.col("size"))
    return histogram.groupBy(
        "measure", "regime", (decile_index + 1).cast("int").alias("decile")
    ).agg(
        F.sum("weight").alias("pair_count"),
        F.count_distinct("binanceSymbol").alias("symbol_count"),
        (F.sum("mismatches") / F.sum("weight")).alias("mismatch_rate"),
        (F.sum("flips") / F.sum("weight")).alias("sign_flip_rate"),
    )


def count_by_freshness_factor(
    scored_pairs: DataFrame, factors: Sequence[int] = FRESHNESS_FACTORS
) -> DataFrame:
    """Count fresh pairs, mismatches and sign flips per freshness factor and regime.

    The input must have been scored with the most lenient factor.
    """
    fresh_pairs = scored_pairs.withColumn(
        "factor", explode_constants(factors, "int")
    ).where(is_fresh(F.col("factor")))
    all_combinations = (
        scored_pairs.sparkSession.range(1, numPartitions=1)
        .select(explode_constants(factors, "int").alias("factor"))
        .withColumn("regime", explode_constants([CALM, HIGH], "string"))
    )
    return (
        fresh_pairs.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy("factor", "regime")
        .agg(
            weighted_count().alias("pair_count"),
            _count_mismatches().alias("mismatch_count"),
            _count_sign_flips().alias("sign_flip_count"),
        )
        .withColumn("mismatch_rate", F.try_divide("mismatch_count", "pair_count"))
    )


def compute_error_quantiles(scored_pairs: DataFrame) -> DataFrame:
    """Compute quantiles of the absolute price gaps and of the absolute clock error of mismatches."""
    measures = {
        "dislocation_re": F.abs("mid_price_dislocation_bps_re"),
        "dislocation_ext": F.abs("mid_price_dislocation_bps_ext"),
        "error": F.when(F.col("is_mismatch") == 1, F.abs("error_bps")),
    }
    return (
        build_weighted_points(
            scored_pairs, INSTRUMENT_REGIME_KEYS, measures, F.col(COPIES)
        )
        .where(F.col("value").isNotNull())
        .groupBy(*INSTRUMENT_REGIME_KEYS, "measure")
        .agg(
            F.max("size").alias("value_count"),
            F.max("largest").alias("max_bps"),
            *[
                exact_quantile("value", p).alias(name)
                for name, p in ERROR_QUANTILES.items()
            ],
        )
    )


def compute_rates_by_run_length(linked_pairs: DataFrame) -> DataFrame:
    """Compute mismatch and sign flip rates by the sign and length of the KuCoin match's episode."""
    compared_count = weighted_count(F.col("is_mismatch").isNotNull())
    return linked_pairs.groupBy("regime", "run_sign", "run_length").agg(
        weighted_count().alias("pair_count"),
        F.count_distinct("kucoinSymbol", "minute_bucket", "run_id").alias(
            "episode_count"
        ),
        compared_count.alias("compared_count"),
        _count_mismatches().alias("mismatch_count"),
        F.try_divide(_count_mismatches(), compared_count).alias("mismatch_rate"),
        F.try_divide(_count_sign_flips(), compared_count).alias("sign_flip_rate"),
    )


def compute_persistence_odds_ratio(
    linked_pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the crude and adjusted odds ratios of a mismatch in persistent versus other runs.

    The adjusted ratio is the Mantel-Haenszel estimate stratified by instrument and minute, so it
    is not confounded by differences in activity between instruments or minutes.
    """
    persistent = is_persistent(settings)
    mismatched = F.col("is_mismatch") == 1
    contingency_cells = {
        "a": persistent & mismatched,
        "b": persistent & ~mismatched,
        "c": ~persistent & mismatched,
        "d": ~persistent & ~mismatched,
    }
    strata = (
        linked_pairs.where(F.col("is_mismatch").isNotNull())
        .groupBy("regime", "run_sign", "binanceSymbol", "minute_bucket")
        .agg(
            weighted_count().alias("n"),
            *[
                weighted_count(cell).alias(name)
                for name, cell in contingency_cells.items()
            ],
        )
    )
    a, b, c, d, n = (F.col(name).cast("double") for name in [*contingency_cells, "n"])
    return strata.groupBy("regime", "run_sign").agg(
        F.sum("n").alias("pair_count"),
        (F.sum("a") + F.sum("b")).alias("persistent_count"),
        F.count("*").alias("stratum_count"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_odds_ratio"),
    )


def summarize_staleness(pairs: DataFrame) -> DataFrame:
    """Summarize deduplicated pairs: unmatched counts, match ages and matches that differ by clock."""
    ages = {"re": partner_age("reception"), "ext": partner_age("extraction")}
    match_changed = F.col("kucoinSequence_re") != F.col("kucoinSequence_ext")
    return pairs.groupBy(*INSTRUMENT_REGIME_KEYS).agg(
        F.count("*").alias("message_count"),
        *[
            F.count_if(age.isNull()).alias(f"unmatched_count_{suffix}")
            for suffix, age in ages.items()
        ],
        *[F.avg(age).alias(f"mean_age_micro_{suffix}") for suffix, age in ages.items()],
        *[F.max(age).alias(f"max_age_micro_{suffix}") for suffix, age in ages.items()],
        F.count_if(match_changed).alias("partner_change_count"),
    )


def summarize_mismatch_causes(pairs: DataFrame) -> DataFrame:
    """Summarize mismatches and clock error of deduplicated pairs by how extraction changed the match.

    The reception-clock match stays the ``same``, or is replaced because it was ``unextracted``, was
    ``still_queued`` when the Binance message was extracted, or was ``overtaken`` by another message.
    A match can also be ``lost`` or ``gained`` under the extraction clock, or the message can be
    ``unmatched`` on both clocks. A Binance message that was never extracted is ``binance_unextracted``.
    """
    reception_seq = F.col("kucoinSequence_re")
    extraction_seq = F.col("kucoinSequence_ext")
    kucoin_extraction_time = F.col("kucoinReceptionTimeMicro") + F.col(
        "kucoin_lag_micro"
    )
    cause = (
        F.when(F.col("binanceExtractionTimeMicro").isNull(), "binance_unextracted")
        .when(reception_seq.isNull() & extraction_seq.isNull(), "unmatched")
        .when(reception_seq.isNull(), "gained")
        .when(extraction_seq.isNull(), "lost")
        .when(reception_seq == extraction_seq, "same")
        .when(kucoin_extraction_time.isNull(), "unextracted")
        .when(
            kucoin_extraction_time > F.col("binanceExtractionTimeMicro"), "still_queued"
        )
        .otherwise("overtaken")
    )
    counts = pairs.groupBy(*INSTRUMENT_REGIME_KEYS, cause.alias("cause")).agg(
        F.count("*").alias("message_count"),
        F.count_if(is_mismatch() == 1).alias("mismatch_count"),
        F.avg(F.abs(clock_error())).alias("mean_abs_error_bps"),
    )
    total_messages = F.sum("message_count").over(
        Window.partitionBy(*INSTRUMENT_REGIME_KEYS)
    )
    return counts.withColumn("message_share", F.col("message_count") / total_messages)
