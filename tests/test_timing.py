"""Test message timing, episodes and summaries against hand-computed results for one stream."""

import math
from dataclasses import replace

import pytest

from tests.compare import assert_same_records, to_records
from tests.feeds import START, make_df, tick
from twinclock.columns import RESUMED
from twinclock.plans.episodes import find_episodes, find_unbroken_episodes, tag_episodes
from twinclock.plans.summaries import (
    measure_cadence,
    summarize_run_length_spread,
    summarize_streams,
)
from twinclock.plans.timing import compute_message_timing
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, SECOND, Period

STREAM_TICKS = [
    tick(1, 1_000, 1_500),
    tick(2, 2_000, 2_600),
    tick(3, 3_000, 3_900),
    tick(4, 4_000, None),
    tick(5, 5_000, 5_400),
    tick(6, 6_000, 6_600),
    tick(7, 7_000, 7_600),
    tick(8, 8_000, 8_650),
    tick(9, 9_000, 9_100),
    tick(10, 10_000, 9_900),
    tick(20, 11_000, 11_300, **{RESUMED: 1}),
    tick(21, MINUTE, MINUTE + 200),
    tick(22, MINUTE + 1_000, MINUTE + 1_100),
]


@pytest.fixture(scope="module")
def timing(spark):
    return compute_message_timing(make_df(spark, reversed(STREAM_TICKS)))


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in to_records(df.select(*columns)))


def test_lag_status_and_distortion(timing):
    assert collect_sorted_tuples(
        timing, "sequence", "lag_micro", "d_status", "d_micro"
    ) == [
        (1, 500, "bucket_start", None),
        (2, 600, "valid", 100),
        (3, 900, "valid", 300),
        (5, 400, "sequence_gap", None),
        (6, 600, "valid", 200),
        (7, 600, "valid", 0),
        (8, 650, "valid", 50),
        (9, 100, "valid", -550),
        (10, 0, "valid", -200),
        (20, 300, "first_after_resume", None),
        (21, 200, "bucket_start", None),
        (22, 100, "valid", -100),
    ]


def test_sequence_wraparound_is_a_gap_without_overflow_error(spark):
    ticks = make_df(spark, [tick(2**63 - 1, 1, 1), tick(-(2**63), 2, 2)])
    assert collect_sorted_tuples(compute_message_timing(ticks), "d_status") == [
        ("bucket_start",),
        ("sequence_gap",),
    ]


def test_runs_span_gaps_but_end_at_zero_distortion_or_minute_boundary(timing):
    run_ids = dict(collect_sorted_tuples(tag_episodes(timing), "sequence", "run_id"))
    assert run_ids == {2: 1, 3: 1, 6: 1, 8: 2, 9: 3, 10: 3, 22: 1}


def test_episodes(timing):
    columns = (
        "run_start_time",
        "run_end_time",
        "run_sign",
        "run_length",
        "run_median_size_micro",
    )
    assert collect_sorted_tuples(find_episodes(timing), *columns) == [
        (START + 2_000, START + 6_000, 1, 3, 200),
        (START + 8_000, START + 8_000, 1, 1, 50),
        (START + 9_000, START + 10_000, -1, 2, 200),
        (START + MINUTE + 1_000, START + MINUTE + 1_000, -1, 1, 100),
    ]


def test_unbroken_episodes_span_minute_boundaries(spark):
    episodes = find_unbroken_episodes(make_df(spark, STREAM_TICKS))
    actual = collect_sorted_tuples(
        episodes, "run_id", "run_length", "run_median_size_micro", "minute_count"
    )
    assert actual == [(1, 3, 200, 1), (2, 1, 50, 1), (3, 4, 100, 2)]


def test_run_length_spread(timing):
    spread = summarize_run_length_spread(find_episodes(timing))
    assert collect_sorted_tuples(spread, *spread.columns) == [
        (START, "calm", 1, 3, 3, 3, 3, 1, 1)
    ]


def test_cadence(timing):
    cadence = measure_cadence(timing)
    assert collect_sorted_tuples(cadence, *cadence.columns) == [
        ("AB-CD", "mid_price", "calm", 1_000, 1_000, 8)
    ]


def test_stream_summary(timing):
    expected = {
        "run_type": ("compression", "stretching"),
        "message_rate_per_second": (12 / 1800, 12 / 1800),
        "median_d0_micro": (400, 400),
        "p95_d0_micro": (900, 900),
        "mean_d0_micro": (412.5, 412.5),
        "episode_count": (2, 2),
        "p95_run_length": (2, 3),
        "median_run_length": (1, 1),
        "persistent_run_share": (0, 0.75),
        "median_persistent_run_size_micro": (None, 200),
        "median_non_persistent_run_size_micro": (100, 50),
        "std_non_persistent_run_size_micro": (math.sqrt(5_000), None),
    }
    assert_same_records(
        to_records(summarize_streams(timing, find_episodes(timing)).select(*expected)),
        [
            dict(zip(expected, row, strict=True))
            for row in zip(*expected.values(), strict=True)
        ],
    )


def test_session_and_regime_cut_are_configurable(spark):
    session = Period(START + 2_000, START + 2_000 + 10 * SECOND)
    settings = replace(DEFAULT_SETTINGS, session=session, regime_cut=START + 6_000)
    timing = compute_message_timing(make_df(spark, STREAM_TICKS), settings)
    episodes = find_episodes(timing, settings)
    assert collect_sorted_tuples(episodes, "run_id", "regime", "run_length")[0] == (
        1,
        "calm",
        2,
    )
    summary = summarize_streams(timing, episodes, settings)
    rates = collect_sorted_tuples(summary, "regime", "message_rate_per_second")
    assert dict(rates) == pytest.approx({"calm": 3 / 0.004, "high": 6 / 9.996})
