"""Change point detection for each symbol's message rate, using binary segmentation."""

from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import TIME
from twinclock.functions.time import during, int_div
from twinclock.settings import DEFAULT_SETTINGS, SECOND, Settings


def _find_best_splits(
    counts: Sequence[int], max_splits: int
) -> Iterator[tuple[int, float, float, float]]:
    """Yield each split's position, its gain, and the mean counts before and after it.

    Gains are compared as exact integer fractions, so ties reliably resolve to the earliest split.
    """
    cumsum = [0, *accumulate(counts)]
    bounds = [0, len(counts)]
    for _ in range(max_splits):
        best_numerator, best_denominator, best_split = 0, 1, None
        for start, end in pairwise(bounds):
            for split in range(start + 1, end):
                n_left, n_right = split - start, end - split
                diff = (cumsum[split] - cumsum[start]) * n_right - (
                    cumsum[end] - cumsum[split]
                ) * n_left
                denominator = n_left * n_right * (end - start)
                if diff * diff * best_denominator > best_numerator * denominator:
                    best_numerator, best_denominator, best_split = (
                        diff * diff,
                        denominator,
                        (start, split, end),
                    )
        if best_split is None:
            return
        insort(bounds, best_split[1])
        means = [
            (cumsum[end] - cumsum[start]) / (end - start)
            for start, end in pairwise(best_split)
        ]
        yield best_split[1], best_numerator / best_denominator, *means


def detect_change_points(
    ticks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    bucket: int = 10 * SECOND,
    max_splits: int = 5,
) -> DataFrame:
    """Find the splits of each symbol's session that most reduce the squared error of its bucket counts.

    Ticks are aggregated in Spark first, so each task receives only one count per session bucket.
    """
    session = settings.session
    bucket_indices = range(len(range(session.start, session.end, bucket)))

    def segment_group(key: tuple, bucket_counts: pd.DataFrame) -> pd.DataFrame:
        counts = (
            bucket_counts.set_index("bucket")["count"]
            .reindex(bucket_indices, fill_value=0)
            .tolist()
        )
        splits = enumerate(_find_best_splits(counts, max_splits), start=1)
        return pd.DataFrame(
            [(*key, split_number, *split) for split_number, split in splits]
        )

    bucket_index = int_div(F.unix_micros(TIME) - session.start, bucket).alias("bucket")
    return (
        ticks.where(during(session))
        .groupBy("exchange", "symbol", bucket_index)
        .count()
        .groupBy("exchange", "symbol")
        .applyInPandas(
            segment_group,
            "exchange string, symbol string, cut_number int, cut bigint, gain double, "
            "before double, after double",
        )
        .select(
            "exchange",
            "symbol",
            "cut_number",
            F.timestamp_micros(F.col("cut") * bucket + session.start).alias("cut_time"),
            "gain",
            (F.col("before") / (bucket / SECOND)).alias("rate_before"),
            (F.col("after") / (bucket / SECOND)).alias("rate_after"),
        )
    )
