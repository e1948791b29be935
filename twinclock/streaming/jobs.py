"""Jobs that replay the recorded tables in a data folder through a live job.

To stream from a real landing folder instead, call ``start`` on the live job directly.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from twinclock.plans.analysis import Analysis, AnalysisOptions
from twinclock.streaming import intake, monitors, revisions
from twinclock.streaming.replay import DEFAULT_BATCHES, replay


def live_ingest(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Stream raw lines into a tick store and a quarantine table, and count them per minute."""
    return replay(intake.LiveIngest(Analysis(spark, data_dir, **options)), batches)


def live_dedupe(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Stream both feeds into a deduplicated tick store."""
    return replay(intake.LiveDedupe(Analysis(spark, data_dir, **options)), batches)


def live_timing(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Maintain timing metrics for both feeds, recomputing them as late ticks arrive."""
    return replay(revisions.LiveTiming(Analysis(spark, data_dir, **options)), batches)


def live_episodes(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Maintain KuCoin episodes across batch boundaries, accounting for late ticks."""
    return replay(revisions.LiveEpisodes(Analysis(spark, data_dir, **options)), batches)


def live_match_reception(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Maintain reception matches as the feeds arrive independently."""
    return replay(
        revisions.LiveMatchReception(Analysis(spark, data_dir, **options)), batches
    )


def live_mismatch_monitor(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Track the mismatch rate per instrument and minute."""
    return replay(
        revisions.LiveMismatchMonitor(Analysis(spark, data_dir, **options)), batches
    )


def live_lag_windows(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Track each symbol's tick rate and lag in one-minute windows that slide every 30 seconds."""
    return replay(
        monitors.LiveLagWindows(Analysis(spark, data_dir, **options)), batches
    )


def live_latest_ticks(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Track the latest value of each stream, unaffected by out-of-order or duplicate ticks."""
    return replay(
        monitors.LiveLatestTicks(Analysis(spark, data_dir, **options)), batches
    )


def live_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    **options: Unpack[AnalysisOptions]
) -> DataFrame:
    """Sessionize each symbol's activity, so that outages appear as gaps between sessions."""
    return replay(
        monitors.LiveActivitySessions(Analysis(spark, data_dir, **options)), batches
    )
