"""Mismatch rate confidence intervals, stratified sampling, and timing-based mismatch prediction."""

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinclock.columns import HIGH, TIME
from twinclock.counted import weighted_count
from twinclock.functions.ticks import clamped_lag
from twinclock.functions.time import floor_time
from twinclock.models.linear import TRAIN, fit_linear_predictor, split_by_time
from twinclock.plans.scoring import (
    INSTRUMENT_REGIME_KEYS,
    has_both_prices,
    is_mismatch,
    partner_age,
)
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, Settings
from twinclock.sources.scratch import stage

# With this many resamples, the percentile rank of a 5% quantile has a standard error of 0.35 points.
RESAMPLES = 4_000
_MAX_DRAWS_PER_BATCH = 1 << 22

_PAIR_KEYS = ["binanceSymbol", "binanceSequence", "binanceReceptionTimeMicro"]


def _bootstrap_rates(
    pair_counts: np.ndarray, mismatch_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Return the mismatch rates of ``RESAMPLES`` bootstrap resamples of the per-minute counts."""
    rng = np.random.default_rng(seed)
    num_minutes = len(pair_counts)
    rates = np.empty(RESAMPLES)
    for batch in np.array_split(
        rates, 1 + RESAMPLES * num_minutes // _MAX_DRAWS_PER_BATCH
    ):
        indices = rng.integers(num_minutes, size=(len(batch), num_minutes))
        batch[:] = mismatch_counts[indices].sum(axis=1) / pair_counts[indices].sum(
            axis=1
        )
    return rates


def bootstrap_rate_intervals(
    scored_pairs: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Compute block-bootstrap confidence intervals for the mismatch rate per instrument and regime.

    Mismatches occur in bursts, so whole minutes are resampled rather than individual pairs. Each
    task receives only two counts per minute. Sampling is seeded by the group key for reproducibility.
    """

    def compute_interval(minute_counts: pd.DataFrame) -> pd.DataFrame:
        minute_counts = minute_counts.sort_values("minute")
        pair_counts = minute_counts["pairs"].to_numpy()
        mismatch_counts = minute_counts["mismatches"].to_numpy()
        rates = _bootstrap_rates(
            pair_counts, mismatch_counts, int(minute_counts["seed"].iloc[0])
        )
        low, high = np.quantile(
            rates, [(1 - confidence) / 2, (1 + confidence) / 2], method="nearest"
        )
        return (
            minute_counts[INSTRUMENT_REGIME_KEYS]
            .head(1)
            .assign(
                pair_count=pair_counts.sum(),
                minute_count=len(minute_counts),
                mismatch_rate=mismatch_counts.sum() / pair_counts.sum(),
                rate_low=low,
                rate_high=high,
            )
        )

    return (
        scored_pairs.groupBy(
            *INSTRUMENT_REGIME_KEYS, F.unix_micros(floor_time(MINUTE)).alias("minute")
        )
        .agg(
            weighted_count().alias("pairs"),
            weighted_count(F.col("is_mismatch") == 1).alias("mismatches"),
        )
        .withColumn(
            "seed", F.shiftrightunsigned(F.xxhash64(*INSTRUMENT_REGIME_KEYS), 1)
        )
        .groupBy(*INSTRUMENT_REGIME_KEYS)
        .applyInPandas(
            compute_interval,
            "binanceSymbol string, regime string, pair_count bigint, minute_count bigint, "
            "mismatch_rate double, rate_low double, rate_high double",
        )
    )


def draw_stratified_sample(
    pairs: DataFrame, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` pairs per instrument, regime and outcome, with sampling weights.

    The pairs with the smallest hashes are selected, so the sample is independent of row order. Spark
    also applies the limit before the shuffle, so only the top rows of a large stratum are shuffled.
    """
    stratum_keys = [*INSTRUMENT_REGIME_KEYS, "is_mismatch"]
    detail_cols = [
        *_PAIR_KEYS[1:],
        "binance_value",
        "kucoin_value_re",
        "kucoin_value_ext",
    ]
    scored_pairs = pairs.where(has_both_prices()).withColumn(
        "is_mismatch", is_mismatch()
    )
    scored_pairs = stage(scored_pairs.select(*stratum_keys, *detail_cols))
    hash_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(*_PAIR_KEYS, F.lit(seed)), *_PAIR_KEYS
    )
    sample = scored_pairs.withColumn("draw", F.row_number().over(hash_window)).where(
        F.col("draw") <= size
    )
    stratum_counts = scored_pairs.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_count")
    )
    weight = F.col("stratum_count") / F.least("stratum_count", F.lit(size))
    return sample.join(stratum_counts, stratum_keys).select(
        *stratum_keys, "draw", "stratum_count", weight.alias("weight"), *detail_cols
    )


def _timing_features() -> list[Column]:
    """Build features for the two ways in which extraction lag can change an as-of match.

    If KuCoin's excess lag is greater than the matched message's age, that message is not yet extracted
    and an older one is matched. If Binance lags more, newer KuCoin messages are extracted first.
    """
    age = F.col("age")
    binance_lag = F.col("binance_lag_micro")
    kucoin_lag = F.col("kucoin_lag_micro")
    log_kucoin_excess = F.log1p(F.greatest(kucoin_lag - binance_lag - age, F.lit(0)))
    log_binance_excess = F.log1p(F.greatest(binance_lag - kucoin_lag, F.lit(0)))
    return [
        *[
            term
            for x in (log_kucoin_excess, log_binance_excess)
            for term in (F.signum(x), x, x * x)
        ],
        F.log1p(age),
        F.log1p(age) * log_binance_excess,
        F.log1p(binance_lag),
        F.log1p(kucoin_lag),
        F.log1p(F.abs(binance_lag - kucoin_lag)),
        (F.col("regime") == HIGH).cast("int"),
    ]


def predict_mismatch_probability(
    pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict mismatch probability by logistic regression on features of each reception-time match."""
    binance_lag = clamped_lag("binanceReceptionTimeMicro", "binanceExtractionTimeMicro")
    examples = stage(
        pairs.where(has_both_prices() & F.col("kucoin_lag_micro").isNotNull()).select(
            *_PAIR_KEYS,
            "regime",
            "kucoin_lag_micro",
            binance_lag.alias("binance_lag_micro"),
            partner_age("reception").alias("age"),
            split_by_time(TIME, settings).alias("split"),
            is_mismatch().alias("is_mismatch"),
        )
    )
    training = examples.where(F.col("split") == TRAIN)
    (base_rate,) = training.agg(F.avg("is_mismatch")).first()
    if base_rate in (None, 0.0, 1.0):
        probability = F.lit(0.5 if base_rate is None else base_rate)
    else:
        estimator = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)
        logit = fit_linear_predictor(
            estimator, training, _timing_features(), F.col("is_mismatch")
        )
        probability = 1 / (1 + F.exp(-logit))
    return examples.select(
        *_PAIR_KEYS, "split", "is_mismatch", probability.alias("probability")
    )
