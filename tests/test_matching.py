"""Test matching and scoring against hand-computed results."""

import math
from dataclasses import replace

import pytest

from tests.compare import to_records
from tests.feeds import START, binance_tick, make_df, tick
from twinclock.columns import TIME
from twinclock.counted import COPIES
from twinclock.plans import catalog
from twinclock.plans.episodes import find_episodes, tag_episodes
from twinclock.plans.matching import compare_clocks, match_ticks, pair_messages
from twinclock.plans.scoring import (
    link_to_episodes,
    add_relative_timing,
    score_fresh_pairs,
)
from twinclock.plans.timing import compute_message_timing
from twinclock.settings import DEFAULT_SETTINGS, MINUTE, SECOND
from twinclock.sources.schemas import CADENCE_SCHEMA

# Each case holds the (reception, extraction) times in seconds of the KuCoin ticks and the Binance
# tick, then the expected KuCoin sequence numbers when matching by reception and by extraction.
CASES = {
    "equal clocks": ([(10, 11)], (10, 11), [1], [1]),
    "nothing earlier": ([(7, 8)], (5, 6), [None], [None]),
    "clocks disagree": ([(10, 11), (12, 15)], (13, 14), [2], [1]),
    "old but in the previous chunk": ([(0, 0)], (59, 59), [1], [1]),
    "younger but two chunks back": ([(29, 29)], (60, 60), [None], [None]),
    "latest extraction out of reach": ([(29, 62), (40, 41)], (61, 63), [2], [2]),
    "received later but extracted earlier": ([(12, 13)], (10, 14), [None], [1]),
    "extracted earlier but in the next chunk": ([(31, 32)], (29, 35), [None], [None]),
    "before the start": ([(-1, -1)], (1, 1), [None], [None]),
    "tied candidates": ([(10, 11), (10, 11)], (12, 13), [1, 2], [1, 2]),
    "no own extraction": ([(10, 11)], (12, None), [1], [None]),
    "no partner extraction": ([(8, 9), (10, None)], (12, 13), [2], [1]),
    "at the end": ([(3299, 3299)], (3300, 3300), [], []),
}


@pytest.fixture(scope="module")
def ticks(spark):
    def to_micros(seconds):
        return [None if second is None else second * SECOND for second in seconds]

    rows = []
    for case, (kucoin_times, binance_times, _, _) in CASES.items():
        rows.append(binance_tick(1, *to_micros(binance_times), symbol=case))
        for sequence, times in enumerate(kucoin_times, start=1):
            rows.append(tick(sequence, *to_micros(times), symbol=f"-{case}"))
    return make_df(spark, rows)


def matches_by_case(matches_df, column: str) -> dict[str, list]:
    rows = to_records(matches_df)
    return {
        case: sorted(r[column] for r in rows if r["binanceSymbol"] == case)
        for case in CASES
    }


@pytest.mark.parametrize(
    "clock, suffix, index", [("reception", "re", 2), ("extraction", "ext", 3)]
)
def test_matches_expected_ticks_for_each_clock(ticks, clock, suffix, index):
    expected = {case: spec[index] for case, spec in CASES.items()}
    assert matches_by_case(match_ticks(ticks, clock), "kucoinSequence") == expected
    expected_latest = {case: sequences[-1:] for case, sequences in expected.items()}
    assert (
        matches_by_case(pair_messages(ticks), f"kucoinSequence_{suffix}")
        == expected_latest
    )


def test_longer_chunks_extend_lookback(ticks):
    matches_df = match_ticks(
        ticks, "reception", replace(DEFAULT_SETTINGS, chunk=MINUTE)
    )
    assert matches_by_case(matches_df, "kucoinSequence")[
        "younger but two chunks back"
    ] == [1]


def test_rejects_unknown_clock(ticks):
    with pytest.raises(ValueError, match="clock must be one of"):
        match_ticks(ticks, "wall")


def test_comparison_cross_joins_ties_and_keeps_unmatched_keys(ticks):
    by_reception_df = match_ticks(ticks, "reception").where(
        "binanceSymbol != 'equal clocks'"
    )
    rows = to_records(compare_clocks(by_reception_df, match_ticks(ticks, "extraction")))
    assert sum(row["binanceSymbol"] == "tied candidates" for row in rows) == 4
    (extraction_only,) = [row for row in rows if row["binanceSymbol"] == "equal clocks"]
    assert (
        extraction_only["kucoinSequence_re"],
        extraction_only["kucoinSequence_ext"],
    ) == (None, 1)
    assert extraction_only[TIME] == START + 10 * SECOND


def score_pairs(spark, cases: list[dict]) -> list[dict]:
    """Score pairs with a Binance price of 100, against median gaps of 100 microseconds."""
    key = {"regime": "calm", "name": "mid_price"}
    rows = [
        {
            **key,
            "binanceSymbol": "ABCD",
            "binanceSequence": index,
            "binanceReceptionTimeMicro": index,
            "binanceExtractionTimeMicro": index,
            "binance_value_re": 100.0,
            "binance_value_ext": 100.0,
            "kucoinReceptionTimeMicro": index - case.get("age_re", 0),
            "kucoinExtractionTimeMicro": index - case.get("age_ext", 0),
            "kucoin_value_re": case.get("re", 99.0),
            "kucoin_value_ext": case.get("ext", 99.0),
            COPIES: 1,
        }
        for index, case in enumerate(cases)
    ]
    cadence = {
        **key,
        "symbol": "AB-CD",
        "q_d_arrival_p50": 100.0,
        "q_d_extraction_p50": 100.0,
    }
    scored_df = score_fresh_pairs(
        make_df(spark, rows, catalog.CLOCK_COMPARISON.layout.schema),
        make_df(spark, rows, catalog.RELATIVE_TIMING.layout.schema),
        make_df(spark, [cadence], CADENCE_SCHEMA),
    )
    return to_records(scored_df.orderBy("binanceSequence"))


def test_computes_dislocation_metrics_and_flags(spark):
    # KuCoin price by (reception, extraction) -> (mismatch, reception dislocation, error, sign flip).
    expected = {
        (99.0, 99.0): (0, 43.648054, 0, 0),
        (99.0, 98.0): (1, 43.648054, 44.091189, 0),
        (99.0, 101.0): (1, 43.648054, -86.861792, 1),
        (100.0, 100.0): (0, 0, 0, 1),
        (99.0, 100.0): (1, 43.648054, -43.648054, 1),
        (0.0, 99.0): (1, None, None, 1),
        (-1.0, -1.0): (0, None, 0, 1),
        (math.nan, math.nan): (0, None, None, 1),
    }
    scored = score_pairs(spark, [{"re": re, "ext": ext} for re, ext in expected])
    columns = "is_mismatch", "mid_price_dislocation_bps_re", "error_bps", "sign_flip"
    for row, expected_values in zip(scored, expected.values(), strict=True):
        assert tuple(row[name] for name in columns) == pytest.approx(
            expected_values, abs=1e-6
        )


def test_freshness_filter_is_strict_on_both_clocks_and_requires_both_prices(spark):
    cases = [
        {"age_re": 999, "age_ext": 999},
        {"age_re": 1_000},
        {"age_ext": 1_000},
        {"ext": None},
    ]
    assert [row["binanceSequence"] for row in score_pairs(spark, cases)] == [0]


def test_pair_spanning_regime_cut_has_timing_but_no_episode(spark):
    cutoff = 30 * MINUTE
    kucoin_df = make_df(
        spark,
        [tick(1, cutoff - 900, cutoff - 800), tick(2, cutoff - 500, cutoff - 100)],
    )
    binance_df = make_df(
        spark,
        [binance_tick(1, cutoff - 1, cutoff), binance_tick(2, cutoff, cutoff + 50)],
    )
    ticks_df = binance_df.unionByName(kucoin_df)
    pairs_df = compare_clocks(
        match_ticks(ticks_df, "reception"), match_ticks(ticks_df, "extraction")
    )
    timing_df = compute_message_timing(kucoin_df)
    relative_timing = to_records(
        add_relative_timing(pairs_df, compute_message_timing(binance_df), timing_df)
    )
    assert {row["regime"]: row["d_lag_micro"] for row in relative_timing} == {
        "calm": -399,
        "high": -350,
    }
    linked = to_records(
        link_to_episodes(pairs_df, tag_episodes(timing_df), find_episodes(timing_df))
    )
    assert [(row["regime"], row["run_median_size_micro"]) for row in linked] == [
        ("calm", 300)
    ]


def test_duplicates_on_both_sides_of_tie_are_collapsed_into_counts(spark):
    kucoin_ticks = [tick(1, 5, 6)] * 3 + [
        tick(2, 5, 6, value=zero) for zero in (-0.0, 0.0)
    ]
    binance_ticks = [binance_tick(7, 8, 9, value=math.nan)] * 5 + [
        binance_tick(8, 8, None)
    ] * 2
    matches_df = match_ticks(
        make_df(spark, [*kucoin_ticks, tick(3, 7, None), *binance_ticks]), "extraction"
    )
    actual = matches_df.select("binanceSequence", "kucoinSequence", COPIES).collect()
    assert sorted(map(tuple, actual)) == [(7, 1, 15), (7, 2, 10), (8, None, 2)]
