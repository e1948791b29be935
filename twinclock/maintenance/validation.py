"""Validation of the raw feeds against the data quality rules that the analysis relies on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from twinclock.columns import (
    EXTRACTION,
    MESSAGE_KEY,
    RECEPTION,
    RESUMED,
    STREAM_KEY,
    TIME,
)
from twinclock.counted import collapse_duplicates
from twinclock.functions.prices import is_valid_price
from twinclock.functions.shapes import explode_constants
from twinclock.functions.ticks import raw_lag
from twinclock.functions.time import during
from twinclock.plans.messages import version
from twinclock.settings import DEFAULT_SETTINGS, SECOND, Settings
from twinclock.sources.schemas import BIGINT, STRING, TICK_COLUMNS, build_schema
from twinclock.sources.scratch import stage
from twinclock.sources.tables import TableLayout

MAX_CLOCK_DRIFT = 30 * SECOND

RULES = (
    "wrong_exchange",
    "outside_session",
    "null_extraction",
    "null_value",
    "negative_lag",
    "bad_price",
    "bad_flag",
    "clock_drift",
    "repeated_row",
    "repeated_message",
)

QUARANTINE = TableLayout(
    "quarantined_ticks",
    build_schema(
        {
            "table_name": STRING,
            **TICK_COLUMNS,
            "rules": ArrayType(STRING),
            "copies": BIGINT,
        }
    ),
    cluster_by=("table_name", *STREAM_KEY),
)


def _violation_conditions(exchange: str, settings: Settings) -> dict[str, Column]:
    """Return the violation condition for each row-level rule."""
    return {
        "wrong_exchange": F.col("exchange") != exchange,
        "outside_session": ~during(settings.session),
        "null_extraction": F.col(EXTRACTION).isNull(),
        "null_value": F.col("value").isNull(),
        "negative_lag": raw_lag() < 0,
        "bad_price": (F.col("name") == settings.metric)
        & ~is_valid_price(F.col("value")),
        "bad_flag": ~F.col(RESUMED).isin(0, 1),
        "clock_drift": F.abs(F.col(RECEPTION) - F.unix_micros(TIME)) > MAX_CLOCK_DRIFT,
    }


def _violated_rule_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(is_violated, rule) for rule, is_violated in conditions.items()]
        )
    )


def find_invalid_ticks(
    ticks: DataFrame, exchange: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the invalid ticks of one feed, with the ``rules`` that each violates.

    Identical ticks with the same violations collapse into one row with a ``copies`` count, so a
    burst of redeliveries costs no more than a single duplicate. The tick that deduplication would
    keep is treated as the original message.
    """
    duplicate_flags = ticks.groupBy(*MESSAGE_KEY).agg(
        (F.count("*") > 1).alias("_repeated")
    )
    flagged = (
        ticks.join(stage(duplicate_flags.where("_repeated")), list(MESSAGE_KEY), "left")
        .withColumn(
            "rules", _violated_rule_names(_violation_conditions(exchange, settings))
        )
        .where(F.col("_repeated") | (F.size("rules") > 0))
    )
    # Stage the join so nothing depends on its partitioning. Spark can then split partitions skewed
    # by heavily duplicated keys.
    candidates = collapse_duplicates(stage(flagged.drop("_repeated")))
    originals = candidates.groupBy(*MESSAGE_KEY).agg(
        F.min(version()).alias("_original")
    )
    first_copy = F.struct(
        _violated_rule_names(
            {"repeated_message": version() != F.col("_original")}
        ).alias("repeats"),
        F.lit(1).cast("long").alias("copies"),
    )
    duplicate_copies = F.struct(
        F.lit(["repeated_row", "repeated_message"]).alias("repeats"),
        (F.col("copies") - 1).alias("copies"),
    )
    return (
        candidates.join(originals, list(MESSAGE_KEY))
        .select(*TICK_COLUMNS, "rules", F.inline(F.array(first_copy, duplicate_copies)))
        .select(*TICK_COLUMNS, F.concat("rules", "repeats").alias("rules"), "copies")
        .where((F.col("copies") > 0) & (F.size("rules") > 0))
    )


def count_violations(ticks: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Return, for every rule, the feed's row count and the number of ticks that violate the rule."""
    totals = ticks.agg(F.count("*").alias("row_count")).select(
        explode_constants(RULES, "string").alias("rule"),
        "row_count",
        F.lit(0).alias("copies"),
    )
    violations = invalid_df.select(F.explode("rules").alias("rule"), "copies")
    return (
        totals.unionByName(violations, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            F.max("row_count").alias("row_count"), F.sum("copies").alias("breach_count")
        )
    )
