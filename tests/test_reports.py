"""Boundary tests for reports, using small synthetic feeds and hand-computed results."""

import math
import random
from collections import defaultdict

from tests.compare import assert_same_records, to_records
from tests.feeds import START, binance_tick, make_delivery, make_df, tick, write_feeds
from twinclock.columns import KUCOIN, RECEPTION, RESUMED
from twinclock.plans.jobs import reverse_pairs
from twinclock.reports import jobs, mismatch
from twinclock.settings import MINUTE, SECOND
from twinclock.sources.schemas import CADENCE_SCHEMA


def assert_rows(result_df, columns: str, expected: list[tuple]) -> None:
    column_names = columns.split()
    expected_records = [dict(zip(column_names, row, strict=True)) for row in expected]
    assert_same_records(to_records(result_df.select(column_names)), expected_records)


def test_backlog_includes_reception_time_and_excludes_extraction_time(spark, tmp_path):
    ticks = [
        *[tick(1, 10, 3 * SECOND)] * 2,
        tick(2, 20, 30),
        tick(3, 30, SECOND - 1),
        tick(4, 40, 40),
        tick(5, 50, None),
        tick(6, 3 * SECOND + 5, 5 * SECOND + 1),
    ]
    assert_rows(
        jobs.extraction_backlog(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "exchange second_start received_count extracted_count peak_backlog end_backlog",
        [
            (KUCOIN, START, 4, 2, 3, 2),
            (KUCOIN, START + 3 * SECOND, 1, 2, 1, 1),
            (KUCOIN, START + 5 * SECOND, 0, 1, 1, 0),
        ],
    )


def test_grid_includes_prices_at_grid_time_and_expires_them_at_thirty_seconds(
    spark, tmp_path
):
    old_ts = -27 * SECOND
    data_dir = write_feeds(
        tmp_path,
        kucoin_ticks=[
            tick(1, old_ts, old_ts + 1),
            tick(2, old_ts, None, value=10.0),
            tick(3, 0, 0, value=0.0),
        ],
        binance_ticks=[binance_tick(1, SECOND, SECOND + 1)],
    )
    assert_rows(
        jobs.dislocation_grid(spark, data_dir),
        "clock grid_time kucoin_value dislocation_bps",
        [
            ("reception", START + SECOND, 10.0, 10_000.0),
            ("reception", START + 2 * SECOND, 10.0, 10_000.0),
            ("extraction", START + 2 * SECOND, 100.0, 0.0),
            ("extraction", START + 3 * SECOND, 100.0, 0.0),
        ],
    )


def test_markout_includes_price_received_exactly_at_horizon(spark, tmp_path):
    prices = {0: 100.0, 1_500: 1000.0, 10_501: 10.0, 200_000: 100.0, 300_000: math.nan}
    data_dir = write_feeds(
        tmp_path,
        kucoin_ticks=[tick(ts, ts, None, value=price) for ts, price in prices.items()],
        binance_ticks=[binance_tick(1, 500, None, value=200.0)],
    )
    assert_rows(
        jobs.signal_markouts(spark, data_dir),
        "clock horizon_micro signal_count win_count loss_count mean_markout_bps",
        [
            ("reception", 1_000, 1, 1, 0, 10_000.0),
            ("reception", 10_000, 1, 1, 0, 10_000.0),
            ("reception", 100_000, 1, 0, 1, -10_000.0),
            ("reception", 1_000_000, 1, 0, 0, 0.0),
        ],
    )


def test_lead_lag_shifts_cross_minute_boundary_with_one_second_lookback(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        kucoin_ticks=[
            tick(1, MINUTE - 1_001 - SECOND, None, value=10.0),
            tick(2, MINUTE + 4_999, None),
            tick(3, MINUTE - 20_000 - SECOND, None, symbol="E-F"),
        ],
        binance_ticks=[
            binance_tick(1, MINUTE - 1, None),
            binance_tick(1, MINUTE, None, symbol="EF"),
        ],
    )
    assert_rows(
        jobs.lead_lag_profile(spark, data_dir),
        "binanceSymbol shift_micro pair_count mean_abs_bps",
        [
            *[("ABCD", shift, 1, 10_000.0) for shift in (-20_000, -5_000, -1_000)],
            *[("ABCD", shift, 1, 0.0) for shift in (5_000, 20_000)],
            ("EF", -20_000, 1, 0.0),
        ],
    )


def test_deciles_group_ties_and_are_weighted_by_copy_count(spark):
    column_names = ["binanceSymbol", "d_lag_micro", "is_mismatch", "copies"]
    rows = [
        ("A", 5, 0, 3),
        ("A", 7, 1, 1),
        ("A", 9, 1, 1),
        ("A", None, 1, 9),
        ("B", 9, 1, 1),
    ]
    scored_df = make_df(
        spark,
        [dict(zip(column_names, row), regime="calm", sign_flip=0) for row in rows],
        "binanceSymbol string, regime string, d_lag_micro long, d_d_micro long, is_mismatch int,"
        " sign_flip int, copies long",
    )
    assert_rows(
        mismatch.compute_rates_by_decile(scored_df),
        "measure decile pair_count symbol_count mismatch_rate",
        [
            ("d_lag_micro", *row)
            for row in [(1, 4, 2, 0.25), (7, 1, 1, 1.0), (9, 1, 1, 1.0)]
        ],
    )


def test_missing_ranges_count_distinct_recovered_sequences(spark, tmp_path):
    ticks = [tick(sequence, 0, None) for sequence in (5, 1, 2, 2, 5_000_000_006)]
    late_ticks = [
        make_delivery(n, 0, tick(sequence, n, None))
        for n, sequence in enumerate((2, 3, 3, 6, 7, 0))
    ]
    data_dir = write_feeds(
        tmp_path,
        kucoin_ticks=[*ticks, tick(5, 9, 9, **{RESUMED: 1})],
        late_ticks=[*late_ticks, make_delivery(9, 0, tick(4, 0, None, name="spread"))],
    )
    assert_rows(
        jobs.missing_sequence_ranges(spark, data_dir),
        "first_missing last_missing missing_count ends_at_resume recovered_count",
        [(3, 4, 2, True, 1), (6, 5_000_000_005, 5_000_000_000, False, 2)],
    )


def test_stratified_odds_ratio_removes_confounding_by_instrument(spark):
    column_names = ["binanceSymbol", "run_sign", "run_length", "is_mismatch", "copies"]
    rows = [
        *[("A", 1, 3, 1, 9), ("A", 1, 3, 0, 3), ("A", 1, 2, 1, 3), ("A", 1, 2, 0, 1)],
        *[("B", 1, 3, 1, 1), ("B", 1, 3, 0, 3), ("B", 1, 2, 1, 3), ("B", 1, 2, 0, 9)],
        *[("C", 1, 3, None, 5), ("A", -1, 3, 1, 2)],
    ]
    linked_df = make_df(
        spark,
        [
            dict(zip(column_names, row), regime="calm", minute_bucket=START)
            for row in rows
        ],
        "binanceSymbol string, regime string, minute_bucket timestamp, run_sign int,"
        " run_length long, is_mismatch int, copies long",
    )
    assert_rows(
        mismatch.compute_persistence_odds_ratio(linked_df),
        "run_sign pair_count persistent_count stratum_count crude_odds_ratio adjusted_odds_ratio",
        [(1, 32, 16, 2, 100 / 36, 1.0), (-1, 2, 2, 1, None, None)],
    )


def test_reverse_pairs_match_within_current_or_previous_chunk(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        binance_ticks=[
            binance_tick(1, 10, 20),
            binance_tick(2, 10, 21, value=math.nan),
        ],
        kucoin_ticks=[
            tick(1, 9, 20),
            *[tick(2, 10, 20)] * 2,
            tick(3, 10, None),
            tick(4, MINUTE - 1, MINUTE),
            tick(5, MINUTE, MINUTE),
        ],
    )
    assert_rows(
        reverse_pairs(spark, data_dir),
        "kucoinSequence binanceSequence_re binanceSequence_ext is_mismatch",
        [
            (1, None, 1, None),
            (2, 2, 1, 1),
            (3, 2, None, None),
            (4, 2, 2, 0),
            (5, None, None, None),
        ],
    )


def test_cadence_audit_tolerates_up_to_a_factor_of_two(spark, tmp_path):
    supplied_gaps = [
        ("a", 50),
        ("a", 50),
        ("b", 200),
        ("c", 49),
        ("d", 201),
        ("e", 100),
        ("e", 101),
    ]
    cadence = [
        dict(
            zip(
                CADENCE_SCHEMA.names,
                (symbol, "mid_price", "calm", gap, 100),
                strict=True,
            )
        )
        for symbol, gap in [*supplied_gaps, ("f", None), ("z", 100)]
    ]
    ticks = [
        tick(n, 100 * n, 100 * n, symbol=symbol) for symbol in "abcdefg" for n in (1, 2)
    ]
    data_dir = write_feeds(tmp_path, kucoin_ticks=ticks, kucoin_cadence=cadence)
    findings = [
        "agrees",
        "agrees",
        "too_strict",
        "too_lax",
        "conflicting",
        "missing",
        "missing",
    ]
    assert_rows(
        jobs.cadence_audit(spark, data_dir),
        "symbol finding",
        [*zip("abcdefg", findings), ("z", "unmeasured")],
    )


def test_sufficient_holdback_recovers_reception_match(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        kucoin_ticks=[tick(1, 0, 1_100, value=10.0), tick(2, 50, 10_101)],
        binance_ticks=[binance_tick(1, 50, 100), binance_tick(2, 60, None)],
    )
    assert_rows(
        jobs.holdback_tradeoff(spark, data_dir),
        "wait_micro pair_count recovered_count unmatched_count mismatch_count mean_abs_error_bps",
        [
            (0, 1, 0, 1, 0, None),
            *[(wait, 1, 0, 0, 1, 10_000.0) for wait in (1_000, 10_000)],
            *[(wait, 1, 1, 0, 0, 0.0) for wait in (100_000, 1_000_000)],
        ],
    )


def test_covariance_requires_overlapping_half_open_return_intervals(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        binance_ticks=[
            binance_tick(1, 0, 0, value=1.0),
            binance_tick(2, 10, 11, value=10.0),
        ],
        kucoin_ticks=[
            tick(1, 10, 10, value=5.0),
            tick(2, 10, 10),
            tick(3, 20, 20, value=1.0),
        ],
    )
    assert_rows(
        jobs.realized_covariance(spark, data_dir),
        "clock kucoin_return_count binance_variance kucoin_variance covariance correlation",
        [("reception", 1, 1e8, 4e8, 0.0, 0.0), ("extraction", 1, 1e8, 4e8, -2e8, -1.0)],
    )


def test_lag_spike_requires_ten_prior_ticks_within_a_minute_and_over_tenfold_lag(
    spark, tmp_path
):
    ticks = [tick(n, 0, 10, symbol=symbol) for n in range(10) for symbol in "AB"]
    ticks += [tick(10, MINUTE, MINUTE + lag, symbol="A") for lag in (100, 101)]
    ticks.append(tick(10, MINUTE + 1, 2 * MINUTE, symbol="B"))
    assert_rows(
        jobs.lag_spikes(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "symbol lag_micro baseline_count baseline_mean_micro",
        [("A", 101, 10, 10.0)],
    )


def test_stalls_sharing_an_endpoint_merge_into_one_incident(spark, tmp_path):
    ticks = [
        tick(1, 0, 100_000),
        tick(1, 100_000, 300_000, symbol="other"),
        tick(2, 250_000, 349_999),
        tick(3, 300_001, 400_001),
    ]
    assert_rows(
        jobs.stall_incidents(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "start_micro end_micro message_count symbol_count max_lag_micro",
        [
            (START, START + 300_000, 2, 2, 200_000),
            (START + 300_001, START + 400_001, 1, 1, 100_000),
        ],
    )


def test_resume_recovery_window_excludes_one_second_boundary(spark, tmp_path):
    ticks = [
        tick(1, -2 * SECOND, None, **{RESUMED: 1}),
        tick(2, 0, -5, **{RESUMED: 1}),
        tick(3, SECOND - 1, SECOND + 9),
        tick(4, SECOND, 2 * SECOND),
    ]
    assert_rows(
        jobs.resume_recovery(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "resume_micro silence_micro message_count max_lag_micro mean_lag_micro",
        [(START - 2 * SECOND, None, 1, None, None), (START, 2 * SECOND, 2, 10, 5.0)],
    )


def test_overtake_requires_strictly_later_reception_and_strictly_earlier_extraction(
    spark, tmp_path
):
    ticks = [
        tick(1, 0, 3 * MINUTE),
        tick(2, 10, 50),
        tick(3, 10, 20),
        tick(4, 2 * MINUTE, 50),
    ]
    assert_rows(
        jobs.extraction_overtakes(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "sequence overtaken_by_micro",
        [(1, 3 * MINUTE - 20)],
    )


def test_persistent_runs_sharing_an_endpoint_overlap(spark, tmp_path):
    binance = [binance_tick(n, 10 * n, 11 * n) for n in range(4)]
    kucoin = [tick(n, 20 + 10 * n, 99 + 9 * n) for n in range(4)]
    kucoin += [tick(n, 21 + 10 * n, 99 + 11 * n, symbol="A-BCD") for n in range(4)]
    kucoin += [tick(n, 10 * n, 11 * n, symbol="ABC-D") for n in range(3)]
    data_dir = write_feeds(tmp_path, binance_ticks=binance, kucoin_ticks=kucoin)
    assert_rows(
        jobs.episode_overlaps(spark, data_dir),
        "binanceSymbol kucoinSymbol overlap_micro same_sign",
        [("ABCD", "AB-CD", 0, False)],
    )


def test_consolidated_tape_orders_kucoin_first_on_ties_and_excludes_unextracted_ticks(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        binance_ticks=[binance_tick(1, 0, 5), binance_tick(2, 1, None)],
        kucoin_ticks=[tick(8, 0, 9), tick(8, 0, 9), tick(9, 2, 5)],
    )
    assert_rows(
        jobs.merged_tape(spark, data_dir),
        "sequence position_re position_ext displacement",
        [(8, 1, 3, 2), (1, 2, 2, 0), (9, 3, 1, -2)],
    )


def test_snapshot_uses_latest_finite_value_as_of_reception_time(spark, tmp_path):
    ticks = [tick(1, 0, 0), tick(5, 2 * MINUTE, None)]
    ticks += [tick(n, 10, None, name="spread", value=float(n)) for n in (2, 3)]
    ticks += [tick(4, 20, 20, name="spread", value=math.nan)]
    ticks += [tick(5, 2 * MINUTE, None, name="book_imbalance", value=-1.0)]
    assert_rows(
        jobs.metric_snapshots(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "sequence spread spread_age_micro book_imbalance book_imbalance_age_micro",
        [(1, None, None, None, None), (5, 3.0, 2 * MINUTE - 10, -1.0, 0)],
    )


def test_extraction_lag_reorders_prices_within_and_across_bars(spark, tmp_path):
    prices = [(0, 9, 2.0), (1, 5, 3.0), (2, SECOND, 1.0), (3, None, 4.0), (4, 4, 0.0)]
    ticks = [
        tick(n, *timestamps, value=value)
        for n, (*timestamps, value) in enumerate(prices)
    ]
    assert_rows(
        jobs.price_bars(spark, write_feeds(tmp_path, kucoin_ticks=ticks)),
        "clock bar_start open_price high_price low_price close_price message_count",
        [
            ("reception", START, 2.0, 4.0, 1.0, 4.0, 4),
            ("extraction", START, 3.0, 3.0, 2.0, 2.0, 2),
            ("extraction", START + SECOND, 1.0, 1.0, 1.0, 1.0, 1),
        ],
    )


def test_spell_spans_one_second_gap_and_invalid_price_but_ends_on_small_dislocation(
    spark, tmp_path
):
    timestamps = [0, 5, SECOND, 2 * SECOND + 1, 2 * SECOND + 2, 2 * SECOND + 3]
    prices = zip(timestamps, [1e3, 0.0, 1e4, 1e3, 100.0, 10.0])
    binance = [
        binance_tick(n, ts, None, value=value) for n, (ts, value) in enumerate(prices)
    ]
    data_dir = write_feeds(
        tmp_path, binance_ticks=binance, kucoin_ticks=[tick(1, 0, 0)]
    )
    assert_rows(
        jobs.dislocation_spells(spark, data_dir),
        "spell_id direction end_micro pair_count peak_bps",
        [
            (1, 1, START + timestamps[2], 2, 20_000.0),
            (2, 1, START + timestamps[3], 1, 10_000.0),
            (3, -1, START + timestamps[5], 1, 10_000.0),
        ],
    )


def test_extraction_capacity_matches_fifo_queue_simulation(
    spark, tmp_path, either_scale
):
    rng = random.Random(1)
    timestamps = [
        MINUTE * rng.choice((1, 1, 3)) - rng.randrange(-3, 300) * 50 for _ in range(900)
    ]
    ticks = [
        tick(n % 400, ts, None, name=name, exchange=f"exchange {n % 2}")
        for n, ts in enumerate(timestamps)
        for name in ("spread", "mid_price")
    ]
    updates = {(row[RECEPTION], row["sequence"], row["exchange"]) for row in ticks}
    waits = defaultdict(list)
    for service_time in (10, 100, 1000):
        busy_until = defaultdict(int)
        for ts, _, exchange in sorted(updates):
            waits[exchange, service_time, ts // MINUTE * MINUTE].append(
                max(busy_until[exchange] - ts, 0)
            )
            busy_until[exchange] = max(busy_until[exchange], ts) + service_time

    def summarize_waits(values: list[int]) -> tuple:
        p99 = sorted(values)[-(-99 * len(values) // 100) - 1]
        return (
            len(values),
            len(values) - values.count(0),
            sum(values) / len(values),
            p99,
            max(values),
        )

    result_df = jobs.extraction_capacity(
        spark, write_feeds(tmp_path, kucoin_ticks=ticks)
    )
    assert_rows(
        result_df,
        " ".join(result_df.columns),
        [key + summarize_waits(values) for key, values in waits.items()],
    )
