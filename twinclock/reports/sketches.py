"""Mergeable lag sketches for estimating quantiles at any coarser grain without rereading the ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from twinclock.columns import STREAM_KEY
from twinclock.sources.schemas import (
    BIGINT,
    STREAM_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from twinclock.sources.tables import TableLayout

# A KLL sketch of this size retains at most about 2,400 values and has a rank error of about 0.4%.
SKETCH_SIZE = 800
QUANTILES = {"p05_micro": 0.05, "p50_micro": 0.5, "p95_micro": 0.95}

LAG_SKETCHES = TableLayout(
    "lag_sketches",
    build_schema(
        {
            "minute_bucket": TIMESTAMP,
            **STREAM_COLUMNS,
            "regime": STRING,
            "message_count": BIGINT,
            "min_lag_micro": BIGINT,
            "max_lag_micro": BIGINT,
            "sketch": BinaryType(),
        }
    ),
    cluster_by=STREAM_KEY,
    time="minute_bucket",
)


def build_lag_sketches(timing: DataFrame) -> DataFrame:
    """Aggregate lag per stream and minute into an exact count, min and max, and a quantile sketch."""
    return timing.groupBy("minute_bucket", *STREAM_KEY, "regime").agg(
        F.count("*").alias("message_count"),
        F.min("lag_micro").alias("min_lag_micro"),
        F.max("lag_micro").alias("max_lag_micro"),
        F.kll_sketch_agg_bigint("lag_micro", SKETCH_SIZE).alias("sketch"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate lag quantiles per symbol and regime, per regime and per exchange."""
    merge_aggs = [
        F.sum("message_count").alias("message_count"),
        F.min("min_lag_micro").alias("min_lag_micro"),
        F.max("max_lag_micro").alias("max_lag_micro"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    ]
    group_keys = ["exchange", "regime", "symbol"]
    level = (
        F.when(F.grouping("regime") == 1, "exchange")
        .when(F.grouping("symbol") == 1, "regime")
        .otherwise("symbol")
    )
    # Pre-aggregate the stored sketches once, so the three grouping sets start from only a few rows.
    rollups = (
        sketches.groupBy(*group_keys)
        .agg(*merge_aggs)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(level.alias("level"), *merge_aggs)
    )
    return rollups.select(
        "level",
        *group_keys,
        "message_count",
        "min_lag_micro",
        "max_lag_micro",
        *[
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))
            .cast("double")
            .alias(name)
            for name, p in QUANTILES.items()
        ],
    )
