"""Heavy-hitter detection for sequence numbers, without counting every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.operators.ordered import NO_HOT_KEYS, HotKeys, find_hot_keys
from twinclock.sources.scratch import stage_lookup, stage

# A bucket's expected count is the limit divided by this factor, so it rarely exceeds the limit by chance.
_HEADROOM = 8
_COUNT_BUCKET = "_tally"


def assign_count_bucket(
    sequence_col: str, keys: Sequence[str], limit: int, expected_rows: int
) -> Column:
    """Hash each row into one of a fixed number of count buckets.

    A run of consecutive sequence numbers shares a bucket. Since a task mostly reads such runs, it
    updates few buckets even when the total number of buckets exceeds its row count.
    """
    run_id = F.shiftright(sequence_col, max((limit // _HEADROOM).bit_length() - 2, 0))
    return F.pmod(
        F.xxhash64(run_id, *keys), F.lit(_HEADROOM * expected_rows // limit + 1)
    )


def find_heavy_hitters(
    df: DataFrame,
    sequence_col: str,
    keys: Sequence[str],
    limit: int,
    expected_rows: int,
) -> HotKeys:
    """Return exactly the sequence numbers that occur more than ``limit`` times per key.

    All rows with a value hash to the same bucket, so a bucket within the limit can be pruned
    (Fang et al., "Computing Iceberg Queries Efficiently", VLDB 1998). Usually every bucket is pruned.
    Otherwise the values in the remaining buckets are counted individually.

    Args:
        expected_rows: estimate of or bound on the row count. Only used to choose the number of buckets.
    """
    bucketed = df.withColumn(
        _COUNT_BUCKET, assign_count_bucket(sequence_col, keys, limit, expected_rows)
    )
    heavy_buckets = stage(
        bucketed.groupBy(_COUNT_BUCKET).count().where(F.col("count") > limit)
    )
    if heavy_buckets.isEmpty():
        return NO_HOT_KEYS
    candidates = bucketed.join(stage_lookup(heavy_buckets), _COUNT_BUCKET, "left_semi")
    return find_hot_keys(candidates, [sequence_col, *keys], limit=limit)
