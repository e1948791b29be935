"""Detect and correct clock skew between the reception and extraction clocks.

Queueing can only increase lag, so a low quantile of a symbol's lags within a second, its *floor*,
is nearly constant. A negative floor means the extraction clock was behind by the difference from
the baseline floor. A symbol's consecutive seconds with negative floors form a skew *interval*.
Symbols share clocks, so intervals that are close in time and offset are clustered into a *segment*:
its offset is the clock step, and the slope of its floors is the clock drift. A negative lag
outside any segment is treated as a glitch in that single update.

Only negative lags count as evidence, and each update counts once across its metrics. A segment
therefore runs from its first negative lag to its last, or to the clock step that ends it. A clock
that runs ahead is indistinguishable from queueing delay and is not corrected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, RECEPTION
from twinclock.functions.ticks import is_matchable, raw_lag
from twinclock.functions.time import floor_to
from twinclock.operators.asof import explode_time_blocks
from twinclock.operators.ordered import (
    NO_HOT_KEYS,
    build_ordered_groups,
    previous_value,
    running_aggregate,
)
from twinclock.operators.quantiles import approximate_quantiles
from twinclock.operators.similarity import resolve_components
from twinclock.plans.matching import pair_messages
from twinclock.plans.scoring import INSTRUMENT_REGIME_KEYS, is_mismatch
from twinclock.settings import DEFAULT_SETTINGS, HOUR, MINUTE, SECOND, Settings
from twinclock.sources.scratch import stage_lookup, stage

# Quantile of each second's lags used as the floor; unlike the minimum, it is robust to outliers.
FLOOR_QUANTILE = 0.1
# Maximum gap between seconds with negative floors in the same skew interval.
MAX_PAUSE = 20 * SECOND
# A floor change larger than this, in microseconds, marks a new clock step.
MIN_STEP = 500
# Minimum number of negative-lag updates for an interval or a second's floor to be considered reliable.
MIN_EVIDENCE = 3
# Minimum number of seconds required to fit a drift.
MIN_DRIFT_SECONDS = 4

CORRECTED_EXTRACTION = "correctedExtractionTimeMicro"

_SYMBOL_KEYS = ["exchange", "symbol"]
_INTERVAL_KEYS = [*_SYMBOL_KEYS, "start_micro"]
_SEGMENT_KEYS = ["exchange", "link"]


def _compute_lag_floors(ticks: DataFrame) -> DataFrame:
    lag = F.col("lag")
    negative_lag_time = F.when(lag < 0, F.col(RECEPTION))
    return (
        ticks.where(raw_lag().isNotNull())
        .groupBy(RECEPTION, *_SYMBOL_KEYS)
        .agg(F.min(raw_lag()).alias("lag"))
        .groupBy(floor_to(F.col(RECEPTION), SECOND).alias("second"), *_SYMBOL_KEYS)
        .agg(
            approximate_quantiles(lag, [FLOOR_QUANTILE])[0].alias("floor"),
            F.count(negative_lag_time).alias("negatives"),
            F.min(negative_lag_time).alias("first"),
            F.max(negative_lag_time).alias("last"),
        )
    )


def _compute_baseline_floors(floors: DataFrame) -> DataFrame:
    non_negative_floor = F.when(F.col("floor") >= 0, F.col("floor"))
    baseline = F.coalesce(
        approximate_quantiles(non_negative_floor, [0.25])[0], F.lit(0.0)
    )
    return floors.groupBy(*_SYMBOL_KEYS).agg(baseline.alias("usual_floor"))


def _find_skew_evidence(floors: DataFrame, baseline_floors: DataFrame) -> DataFrame:
    """Return the seconds with a negative floor, each with its ``offset`` and interval start.

    An interval ended by a clock step gets an extra row holding only the ``last`` instant before the step.
    """
    second, floor, negative_count, prev = map(
        F.col, ("second", "floor", "negatives", "before")
    )
    is_step = (F.least(negative_count, prev["negatives"]) >= MIN_EVIDENCE) & (
        F.abs(floor - prev["floor"]) > MIN_STEP
    )
    follows_negative = (prev["floor"] < 0) & (second - prev["second"] <= MAX_PAUSE)
    new_start = F.when(
        (floor < 0) & (prev.isNull() | ~follows_negative | is_step), F.col("first")
    )
    # A baseline floor shows the clock is correct and ends an interval. A higher one is only queueing delay.
    informative = floors.join(baseline_floors, _SYMBOL_KEYS).where(
        floor <= F.col("usual_floor") + MIN_STEP
    )
    # No hot keys: each symbol's hourly bucket holds at most one row per second.
    labelled = (
        build_ordered_groups(
            informative, _SYMBOL_KEYS, ["second"], bucket=HOUR, crowd=NO_HOT_KEYS
        )
        .scan(before=previous_value(F.struct(second, floor, negative_count)))
        .scan(
            start_micro=running_aggregate(F.max, new_start),
            earlier=running_aggregate(F.max, new_start, inclusive=False),
        )
        .rows.where(floor < 0)
    )
    offset = (F.col("usual_floor") - floor).alias("offset")
    step_boundaries = labelled.where(follows_negative & is_step).select(
        *_SYMBOL_KEYS,
        F.col("earlier").alias("start_micro"),
        (F.col("first") - 1).alias("last"),
    )
    evidence = labelled.select(*_INTERVAL_KEYS, "negatives", "first", "last", offset)
    return evidence.unionByName(step_boundaries, allowMissingColumns=True)


def _linear_fit_aggregates(start: Column) -> list[Column]:
    """Return aggregates for the end time, negative-lag count and weighted linear fit of the offsets."""
    weight = F.col("negatives")
    offset = F.col("offset")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    elapsed = ((F.col("first") - start) + (F.col("last") - start)) / 2 / SECOND
    slope = F.try_divide(
        weighted_mean(elapsed * offset)
        - weighted_mean(elapsed) * weighted_mean(offset),
        weighted_mean(elapsed * elapsed)
        - weighted_mean(elapsed) * weighted_mean(elapsed),
    )
    observed_seconds = F.least(F.count(offset), F.max(elapsed) - F.min(elapsed) + 1)
    drift = F.when(observed_seconds >= MIN_DRIFT_SECONDS, slope).otherwise(0.0)
    return [
        F.max("last").alias("end_micro"),
        F.sum(weight).alias("negative_count"),
        (weighted_mean(offset) - drift * weighted_mean(elapsed)).alias("step_micro"),
        drift.alias("drift_micro_per_second"),
    ]


def _cluster_skew_intervals(evidence: DataFrame) -> DataFrame:
    """Return the intervals in each segment, with their bounds and its best-supported interval as ``link``.

    Each interval is assigned to nearby cells of a time-offset grid and linked to the reliable
    interval with the most evidence in any of them. Links only point toward more evidence, so
    scattered glitches cannot merge two segments.
    """
    start = F.col("start_micro")
    end = F.col("end_micro")
    step = F.col("step_micro")
    end_offset = step + F.col("drift_micro_per_second") * (end - start) / SECOND
    min_offset = F.least(step, end_offset).cast("long")
    offset_span = F.abs(end_offset - step).cast("long")
    cells = stage(
        evidence.groupBy(*_INTERVAL_KEYS)
        .agg(*_linear_fit_aggregates(start))
        .withColumn(
            "id", F.struct("negative_count", "start_micro", "end_micro", "symbol")
        )
        .withColumn(
            "when", explode_time_blocks(start, end - start + MAX_PAUSE, MAX_PAUSE)
        )
        .withColumn(
            "level",
            explode_time_blocks(min_offset, offset_span + MIN_STEP // 2, MIN_STEP // 2),
        )
    )
    cell_keys = ["exchange", "when", "level"]
    reliable_cells = cells.where(F.col("negative_count") >= MIN_EVIDENCE)
    links = (
        cells.join(
            reliable_cells.groupBy(*cell_keys).agg(F.max("id").alias("link")), cell_keys
        )
        .groupBy(F.col("exchange").alias("scope"), "id")
        .agg(F.max("link").alias("link"))
    )
    return resolve_components(links).select(
        F.col("scope").alias("exchange"), "id.*", "link"
    )


def _fit_segments(
    floors: DataFrame, baseline_floors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit each segment to the evidence from all its symbols; return the segments and their intervals."""
    evidence = stage(_find_skew_evidence(floors, baseline_floors))
    intervals = _cluster_skew_intervals(evidence)
    segment_starts = intervals.groupBy(*_SEGMENT_KEYS).agg(
        F.min("start_micro").alias("opening"),
        F.count_distinct("symbol").alias("symbol_count"),
    )
    segments = (
        evidence.join(intervals.select(*_INTERVAL_KEYS, "link"), _INTERVAL_KEYS)
        .join(segment_starts, _SEGMENT_KEYS)
        .groupBy(*segment_starts.columns)
        .agg(*_linear_fit_aggregates(F.col("opening")))
    )
    return segments, intervals.select(*_INTERVAL_KEYS, "end_micro", "link")


def find_skew_segments(ticks: DataFrame) -> DataFrame:
    """Return the periods in which an extraction clock was behind, with their step and drift.

    ``symbol`` is the symbol with the most evidence among the ``symbol_count`` that share the clock step.
    """
    floors = stage(_compute_lag_floors(ticks))
    segments, _ = _fit_segments(floors, _compute_baseline_floors(floors))
    return segments.select(
        "exchange",
        "link.symbol",
        "symbol_count",
        F.col("opening").alias("start_micro"),
        *["end_micro", "negative_count", "step_micro", "drift_micro_per_second"],
    )


def correct_extraction_times(ticks: DataFrame) -> DataFrame:
    """Add the corrected extraction time, corrected lag and correction reason to every tick.

    ``skew`` is ``segment``, ``glitch`` or ``none``, and null for a tick that was not extracted.
    All ticks within a symbol's interval of a segment are shifted, including those with a positive
    raw lag. Corrected lags are never negative.
    """
    floors = stage(_compute_lag_floors(ticks))
    baseline_floors = stage_lookup(_compute_baseline_floors(floors))
    start = F.col("start_micro")
    end = F.col("end_micro")
    reception_time = F.col(RECEPTION)
    interval_struct = F.struct(
        start, end, "opening", "step_micro", "drift_micro_per_second"
    )
    segments, intervals = _fit_segments(floors, baseline_floors)
    # At most 60 intervals of a symbol overlap one minute, which bounds the comparisons per tick.
    intervals_by_minute = (
        intervals.join(segments.drop("end_micro"), _SEGMENT_KEYS)
        .withColumn("minute", explode_time_blocks(start, end - start, MINUTE))
        .groupBy(*_SYMBOL_KEYS, "minute")
        .agg(F.collect_list(interval_struct).alias("near"))
    )
    matching_intervals = F.filter(
        "near", lambda x: reception_time.between(x.start_micro, x.end_micro)
    )
    segment, lag = F.col("segment"), raw_lag()
    drift_offset = (
        segment.drift_micro_per_second * (reception_time - segment.opening) / SECOND
    )
    skew_type = (
        F.when(lag.isNull(), None)
        .when(segment.isNotNull(), "segment")
        .when(lag < 0, "glitch")
        .otherwise("none")
    )
    correction = (
        F.when(
            F.col("skew") == "segment",
            F.greatest(segment.step_micro + drift_offset, -lag, F.lit(0)),
        )
        .when(F.col("skew") == "glitch", F.col("usual_floor") - lag)
        .when(F.col("skew") == "none", 0)
    )
    return (
        ticks.withColumn("minute", floor_to(reception_time, MINUTE))
        .join(stage_lookup(intervals_by_minute), [*_SYMBOL_KEYS, "minute"], "left")
        .join(baseline_floors, _SYMBOL_KEYS, "left")
        .withColumn("segment", F.get(matching_intervals, 0))
        .withColumn("skew", skew_type)
        .withColumn("correction_micro", F.round(correction).cast("long"))
        .select(
            *ticks.columns,
            "skew",
            segment.step_micro.alias("step_micro"),
            segment.drift_micro_per_second.alias("drift_micro_per_second"),
            "correction_micro",
            (F.col(EXTRACTION) + F.col("correction_micro")).alias(CORRECTED_EXTRACTION),
            (lag + F.col("correction_micro")).alias("corrected_lag_micro"),
        )
    )


def compare_corrected_mismatch_rates(
    pairs: DataFrame, ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare mismatch rates of the unique pairs and of the same ticks re-paired after skew correction.

    Mismatches removed by the correction were caused by clock skew; the rest are due to queueing delay.
    """

    def compute_rates(matched_pairs: DataFrame, prefix: str) -> DataFrame:
        return matched_pairs.groupBy(*INSTRUMENT_REGIME_KEYS).agg(
            F.count(is_mismatch()).alias(f"{prefix}compared_count"),
            F.count_if(is_mismatch() == 1).alias(f"{prefix}mismatch_count"),
            F.avg(is_mismatch()).alias(f"{prefix}mismatch_rate"),
        )

    corrected_ticks = stage(
        correct_extraction_times(ticks)
        .where(is_matchable(settings.metric))
        .withColumn(EXTRACTION, F.col(CORRECTED_EXTRACTION))
        .select(*ticks.columns)
    )
    corrected_rates = compute_rates(
        pair_messages(corrected_ticks, settings), "corrected_"
    )
    return compute_rates(pairs, "").join(
        corrected_rates, INSTRUMENT_REGIME_KEYS, "full"
    )
