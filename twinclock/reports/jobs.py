"""Report jobs. Derived tables are read from ``out_dir`` if materialized, and computed otherwise.

Both the derived tables and the input ticks reflect the corrections accepted in that directory.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from twinclock.operators.joins import union_all
from twinclock.plans import catalog
from twinclock.plans.analysis import Analysis, DerivedTable, AnalysisOptions, Scope
from twinclock.plans.catalog import union_feed_lags, union_feed_timings
from twinclock.plans.summaries import measure_cadence
from twinclock.reports import (
    capacity,
    continuity,
    covariance,
    coverage,
    holdback,
    lag,
    mismatch,
    persistence,
    prices,
    signals,
    sketches,
)
from twinclock.settings import MINUTE

LAG_SKETCHES = DerivedTable(
    sketches.LAG_SKETCHES,
    lambda analysis: sketches.build_lag_sketches(union_feed_lags(analysis)),
    inputs=(catalog.BINANCE_TIMING, catalog.KUCOIN_TIMING),
    scope=Scope(stamps=lambda session: session.widened(MINUTE)),
)


def lag_tail_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute exact median and tail lags per exchange and regime.

    Unlike sketch estimates, the results are deterministic, as required for publication.
    """
    return lag.compute_tail_quantiles(
        union_feed_lags(Analysis(spark, data_dir, **options))
    )


def arrival_lateness(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Measure the delay from event time to arrival at the collector for each exchange.

    This shows how far back live jobs must reprocess, and whether the chunks are long enough.
    """
    analysis = Analysis(spark, data_dir, **options)
    return lag.compute_lateness_quantiles(analysis.ticks(), analysis.settings)


def lag_heatmap(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Bin lags into power-of-two buckets per exchange and minute for plotting."""
    return lag.build_lag_heatmap(union_feed_lags(Analysis(spark, data_dir, **options)))


def lag_spikes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find ticks whose lag exceeds ten times their stream's baseline from the preceding minute."""
    return lag.detect_lag_spikes(union_feed_lags(Analysis(spark, data_dir, **options)))


def regime_lag_shift(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compare each stream's load and lag distribution between the calm and high regimes."""
    return lag.compute_regime_shift(
        union_feed_lags(Analysis(spark, data_dir, **options))
    )


def extraction_backlog(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute the extraction queue depth per exchange and second."""
    return lag.compute_extraction_backlog(Analysis(spark, data_dir, **options).ticks())


def extraction_capacity(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Simulate queue waits for each feed's recorded arrivals at several extraction speeds.

    Use this for capacity planning: it shows how fast a worker must be to absorb bursts.
    """
    return capacity.summarize_waits_by_minute(
        Analysis(spark, data_dir, **options).ticks()
    )


def stall_incidents(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Merge overlapping stalls into exchange-wide incidents, with their extent and maximum lag."""
    analysis = Analysis(spark, data_dir, **options)
    return lag.detect_stall_incidents(analysis.ticks(), analysis.settings)


def lag_sketch_rollup(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Roll up stored sketches into lag quantiles at three levels, building the sketches if needed."""
    analysis = Analysis(spark, data_dir, **options)
    return sketches.roll_up_sketches(analysis.ensure(LAG_SKETCHES))


def continuity_summary(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Count each stream's ticks by continuity status and compute the valid share.

    Only valid ticks have a distortion, so the share indicates how reliable the stream's episodes are.
    """
    return continuity.summarize_statuses(
        union_feed_timings(Analysis(spark, data_dir, **options))
    )


def missing_sequence_ranges(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find each stream's missing sequence ranges and count the late arrivals within them.

    This audits the raw feeds, so corrections accepted in the output directory do not fill gaps.
    """
    analysis = Analysis(spark, data_dir, **options)
    return continuity.find_sequence_gaps(
        analysis.raw_ticks(), analysis.feeds.deliveries
    )


def resume_recovery(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Measure the idle time before each reconnect and the lag in the second after it."""
    return continuity.measure_resume_recovery(
        Analysis(spark, data_dir, **options).ticks()
    )


def extraction_overtakes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find messages that reached consumers after a newer message in the same stream.

    Each out-of-order message overwrote a current value with a stale one.
    """
    return continuity.find_out_of_order_messages(
        Analysis(spark, data_dir, **options).ticks()
    )


def run_length_distribution(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute the run length distribution for both exchanges.

    The result gives the persistent share for every possible minimum run length.
    """
    analysis = Analysis(spark, data_dir, **options)
    runs = union_all(map(analysis.rows, (catalog.BINANCE_EPISODES, catalog.EPISODES)))
    return persistence.compute_run_length_distribution(runs)


def longest_episodes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Return the three longest runs per KuCoin stream, regime and sign."""
    return persistence.get_longest_runs(
        Analysis(spark, data_dir, **options).rows(catalog.EPISODES)
    )


def distortion_autocorrelation(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute the autocorrelation of distortion at offsets of up to ten messages.

    This measures persistence independently of how runs are defined.
    """
    analysis = Analysis(spark, data_dir, **options)
    pairs = [
        persistence.build_distortion_pairs(
            analysis.rows(table), crowd=analysis.crowded_minutes(table)
        )
        for table in (catalog.BINANCE_TIMING, catalog.KUCOIN_TIMING)
    ]
    return persistence.compute_autocorrelation(union_all(pairs))


def episode_overlaps(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find an instrument's persistent runs that overlap in time across the two exchanges.

    Within a pair, runs of the same sign partly cancel out and runs of opposite signs add up.
    """
    analysis = Analysis(spark, data_dir, **options)
    return persistence.overlaps(
        analysis.rows(catalog.BINANCE_EPISODES),
        analysis.rows(catalog.EPISODES),
        analysis.settings,
    )


def mismatch_rates(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute the main result: how often the choice of clock changes the matched price or gap sign."""
    return mismatch.compute_mismatch_rates(
        Analysis(spark, data_dir, **options).rows(catalog.DISLOCATION_MISMATCH)
    )


def mismatch_by_decile(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute mismatch and sign flip rates by decile of the pairs' relative timing.

    If delay causes the mismatches, they are concentrated in the outer deciles.
    """
    analysis = Analysis(spark, data_dir, **options)
    return mismatch.compute_rates_by_decile(analysis.rows(catalog.DISLOCATION_MISMATCH))


def freshness_sweep(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Measure the sensitivity of mismatch counts to the freshness threshold.

    A finding that holds at only one threshold is an artefact of that threshold.
    """
    analysis = Analysis(spark, data_dir, **options)
    max_factor = max(mismatch.FRESHNESS_FACTORS)
    fresh_pairs = catalog.build_fresh_pairs(
        analysis, analysis.feeds.cadence, max_factor
    )
    return mismatch.count_by_freshness_factor(fresh_pairs)


def error_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compare the size of the clock-induced error with the size of the price gap."""
    analysis = Analysis(spark, data_dir, **options)
    return mismatch.compute_error_quantiles(analysis.rows(catalog.DISLOCATION_MISMATCH))


def mismatch_by_run_length(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute mismatch and sign flip rates by the episode length of the matched KuCoin tick."""
    analysis = Analysis(spark, data_dir, **options)
    return mismatch.compute_rates_by_run_length(
        analysis.rows(catalog.MISMATCH_EPISODES)
    )


def persistent_run_odds(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute the mismatch odds ratio for persistent runs."""
    analysis = Analysis(spark, data_dir, **options)
    return mismatch.compute_persistence_odds_ratio(
        analysis.rows(catalog.MISMATCH_EPISODES), analysis.settings
    )


def match_staleness(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Summarize the age of each instrument's matches and how often they are missing or differ."""
    return mismatch.summarize_staleness(
        Analysis(spark, data_dir, **options).rows(catalog.UNIQUE_PAIRS)
    )


def mismatch_causes(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Summarize why extraction changes each instrument's matches, with the price error per cause."""
    return mismatch.summarize_mismatch_causes(
        Analysis(spark, data_dir, **options).rows(catalog.UNIQUE_PAIRS)
    )


def asof_unbounded(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """As-of join each Binance price to the last KuCoin price received, with unbounded lookback.

    This finds matches for low-activity instruments that fall outside the chunked join's lookback.
    """
    analysis = Analysis(spark, data_dir, **options)
    return prices.join_last_known_prices(analysis.ticks(), analysis.settings)


def merged_tape(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Build a consolidated tape per instrument, showing how far extraction displaces each message."""
    analysis = Analysis(spark, data_dir, **options)
    return prices.merged_tape(analysis.ticks(), analysis.settings)


def metric_snapshots(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Enrich each mid price with the spread and book imbalance as of its reception time."""
    analysis = Analysis(spark, data_dir, **options)
    return prices.build_book_snapshots(analysis.ticks(), analysis.settings)


def price_bars(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Build one-second OHLC bars per symbol and clock.

    Comparing the clocks shows how delay affects the bars that downstream users receive.
    """
    analysis = Analysis(spark, data_dir, **options)
    return prices.build_ohlc_bars(analysis.ticks(), analysis.settings)


def dislocation_grid(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Sample the cross-exchange price gap every second for each clock.

    The result is time-weighted, whereas the pair tables are message-weighted.
    """
    analysis = Analysis(spark, data_dir, **options)
    return prices.build_dislocation_grid(analysis.ticks(), analysis.settings)


def signal_agreement(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Report which reception-clock threshold signals also occur under the extraction clock."""
    return signals.compute_signal_agreement(
        Analysis(spark, data_dir, **options).rows(catalog.UNIQUE_PAIRS)
    )


def dislocation_spells(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Find periods of sustained price dislocation between the exchanges for each clock."""
    return signals.find_dislocation_spells(
        Analysis(spark, data_dir, **options).rows(catalog.UNIQUE_PAIRS)
    )


def signal_markouts(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute markouts to check whether KuCoin follows Binance after each clock's signals.

    A spurious signal caused only by delay is not followed by a price move.
    """
    analysis = Analysis(spark, data_dir, **options)
    pairs = analysis.in_window(analysis.rows(catalog.UNIQUE_PAIRS))
    return signals.compute_markouts(pairs, analysis.ticks(), analysis.settings)


def lead_lag_profile(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Estimate which exchange leads under each clock from the price gap at several time offsets."""
    analysis = Analysis(spark, data_dir, **options)
    return signals.compute_lead_lag(analysis.ticks(), analysis.settings)


def holdback_tradeoff(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Measure the remaining mismatch when a consumer delays each Binance price by various waits.

    This shows how much added latency is needed for the correct KuCoin match to be extracted.
    """
    analysis = Analysis(spark, data_dir, **options)
    return holdback.compute_holdback_tradeoff(
        analysis.ticks(of=catalog.MATCHED_MESSAGES), analysis.settings
    )


def realized_covariance(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Compute tick-by-tick volatility and cross-exchange return correlation for each clock.

    The difference between the clocks is the effect of extraction delay on downstream risk metrics.
    """
    analysis = Analysis(spark, data_dir, **options)
    return covariance.compute_realized_covariance(analysis.ticks(), analysis.settings)


def instrument_coverage(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Report which instruments trade on both exchanges, have symbol collisions or lack cadence data."""
    analysis = Analysis(spark, data_dir, **options)
    return coverage.summarize_instruments(
        analysis.ticks(), analysis.feeds.cadence, analysis.settings
    )


def cadence_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Flag supplied cadence entries that are missing, conflicting or far from the measured gaps.

    Such entries cause the freshness filter to silently drop, duplicate or wrongly accept pairs.
    """
    analysis = Analysis(spark, data_dir, **options)
    measured = measure_cadence(analysis.rows(catalog.KUCOIN_TIMING))
    return coverage.audit_cadence(measured, analysis.feeds.cadence)


def row_count_audit(
    spark: SparkSession, data_dir: str, **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Count each instrument's rows at every stage to show where rows fan out or are dropped."""
    analysis = Analysis(spark, data_dir, **options)
    shared_tables = (
        *catalog.MATCHES.values(),
        catalog.CLOCK_COMPARISON,
        catalog.RELATIVE_TIMING,
    )
    final_tables = (catalog.DISLOCATION_MISMATCH, catalog.MISMATCH_EPISODES)
    tables = {table.name: analysis.shared(table) for table in shared_tables}
    tables |= {table.name: analysis.rows(table) for table in final_tables}
    return coverage.count_rows_by_stage(
        analysis.ticks(of=catalog.MATCHING), tables, analysis.settings
    )
