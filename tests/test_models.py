"""Test models against brute force, holdout data, or synthetic feeds with known ground truth."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_records, assert_same_rows, to_records, run_sql
from tests.feeds import START, make_df
from twinclock.columns import RECEPTION, STREAM_KEY, TIME
from twinclock.counted import COPIES, collapse_duplicates
from twinclock.definitions import get_definition_sql
from twinclock.models.baselines import compute_clipped_baselines
from twinclock.models.load import fit_load_model, forecast_lag
from twinclock.models.mismatch import bootstrap_rate_intervals
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis
from twinclock.reports.persistence import compute_autocorrelation
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, SECOND


def group_records(data_dir: str, definition_name: str, keys) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in to_records(run_sql(data_dir, get_definition_sql(definition_name))):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def as_records(columns: list[str], rows) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def sigma_clip(lags: list[int]) -> tuple:
    retained = lags
    for iteration in range(11):
        mean = Fraction(sum(retained), len(retained))
        variance = sum((lag - mean) ** 2 for lag in retained) / len(retained)
        inliers = [
            lag for lag in retained if lag <= mean or (lag - mean) ** 2 <= 9 * variance
        ]
        if inliers == retained or iteration == 10:
            stats = len(retained), float(mean), math.sqrt(variance), max(retained)
            return len(lags), iteration, *stats, inliers == retained
        retained = inliers


def test_sigma_clipping_is_exact_at_threshold_and_stops_after_ten_iterations(
    spark, either_scale
):
    rng = random.Random(3)
    streams = [
        [7],
        [5] * 20,
        [0] * 9 + [10],
        [10**14] * 9 + [10**14 + 1],
        [10**14] * 10 + [10**14 + 1],
        [0] * 40 + [8**power for power in range(14)],
    ]
    for _ in range(60):
        streams.append([int(rng.paretovariate(0.8)) for _ in range(rng.randint(5, 90))])
    keys = [("x", str(index), "mid_price", "calm") for index in range(len(streams))]
    rows = [
        (*key, lag) for key, lags in zip(keys, streams, strict=True) for lag in lags
    ]
    schema = (
        "exchange string, symbol string, name string, regime string, lag_micro bigint"
    )
    timing_df = make_df(
        spark, as_records([*STREAM_KEY, "regime", "lag_micro"], rows), schema
    )
    result_df = compute_clipped_baselines(timing_df)
    expected = [
        (*key, *sigma_clip(lags)) for key, lags in zip(keys, streams, strict=True)
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_records(to_records(result_df), as_records(result_df.columns, expected))


@pytest.fixture
def scattered_groups(spark):
    """Groups of 2 to 119 rows, repartitioned so merging partial aggregates adds rounding error."""
    sizes_df = spark.range(2, 120).toDF("size")
    return sizes_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), "size"))
    ).repartition(5)


def test_constant_load_gives_null_fit_and_constant_lag_gives_zero_slope(
    scattered_groups,
):
    size, position = F.col("size"), F.col("place")
    streams_df = scattered_groups.withColumns(
        {key: size for key in ("exchange", "symbol", "regime")}
    )
    constant_load_df = streams_df.withColumns(
        {RECEPTION: position, "lag_micro": position}
    )
    constant_lag_df = streams_df.where(size > 2).withColumns(
        {RECEPTION: position - 2, "lag_micro": size}
    )
    fits = to_records(fit_load_model(constant_load_df))
    assert {(row["intercept"], row["slope"], row["r_squared"]) for row in fits} == {
        (None,) * 3
    }
    fits = to_records(fit_load_model(constant_lag_df))
    assert {(row["slope"], row["r_squared"]) for row in fits} == {(0, None)}


def test_constant_distortion_has_null_autocorrelation(scattered_groups):
    constant_cols = {
        name: F.col("size")
        for name in ("exchange", "name", "regime", "step", "earlier")
    }
    pairs_df = scattered_groups.withColumns({**constant_cols, "later": F.col("place")})
    assert {
        row["correlation"] for row in to_records(compute_autocorrelation(pairs_df))
    } == {None}


def test_bootstrap_intervals_match_exhaustive_resampling(spark):
    minute_counts = {
        "A": [(10, 1), (3, 3), (20, 4), (7, 0), (5, 2), (9, 8)],
        "B": [(4, 1)],
    }
    rows = [
        {
            TIME: START + minute * MINUTE,
            "binanceSymbol": symbol,
            "is_mismatch": int(i < mismatch_count),
        }
        for symbol, counts in minute_counts.items()
        for minute, (pair_count, mismatch_count) in enumerate(counts)
        for i in range(pair_count)
    ]
    pairs_df = make_df(spark, rows, catalog.DISLOCATION_MISMATCH.layout.schema).drop(
        COPIES
    )
    scored_df = collapse_duplicates(pairs_df.fillna("calm"))
    result_df = bootstrap_rate_intervals(scored_df)
    assert_same_rows(result_df, bootstrap_rate_intervals(scored_df.repartition(5)))
    for row in to_records(result_df):
        counts = minute_counts.pop(row["binanceSymbol"])
        sums = np.array(list(product(counts, repeat=len(counts)))).sum(axis=1)
        bounds = np.quantile(sums[:, 1] / sums[:, 0], [0.02, 0.08, 0.92, 0.98])
        pair_count, mismatch_count = np.sum(counts, axis=0)
        assert (row["pair_count"], row["minute_count"]) == (pair_count, len(counts))
        assert row["mismatch_rate"] == mismatch_count / pair_count
        assert bounds[0] <= row["rate_low"] <= bounds[1]
        assert bounds[2] <= row["rate_high"] <= bounds[3]
    assert not minute_counts


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def test_forecast_has_no_leakage_from_current_or_future_seconds(spark, recorded):
    timing_df = catalog.union_feed_timings(Analysis(spark, recorded))
    seconds = sorted(
        {row[TIME] // SECOND * SECOND for row in to_records(timing_df.select(TIME))}
    )
    cutoff = next(
        second
        for second in seconds
        if second > DEFAULT_SETTINGS.holdout_from + 5 * MINUTE
    )
    perturbed_lag = F.col("lag_micro") + F.when(
        F.unix_micros(TIME) >= cutoff, SECOND
    ).otherwise(0)
    forecasts = [
        forecast_lag(df).where(F.unix_micros("second_start") <= cutoff).drop("actual")
        for df in (timing_df, timing_df.withColumn("lag_micro", perturbed_lag))
    ]
    assert_same_rows(*forecasts)
