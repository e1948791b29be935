"""Deduplicate stored ticks into unique messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION, MESSAGE_KEY, RESUMED, TIME
from twinclock.functions.prices import is_valid_price
from twinclock.settings import DEFAULT_SETTINGS, Settings
from twinclock.sources.schemas import TICK_SCHEMA

DELIVERY_ORDER_COLUMNS = ("delivered_at", "delivery_id")


def version() -> Column:
    """Build a struct of a tick's non-key fields that sorts the preferred duplicate first."""
    return F.struct(
        F.col(EXTRACTION).isNull().alias("unextracted"),
        EXTRACTION,
        TIME,
        F.col("value").isNull().alias("valueless"),
        "value",
        RESUMED,
    )


def deduplicate_messages(ticks: DataFrame) -> DataFrame:
    """Keep the earliest extracted tick for each message and add its ``copy_count``.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    grouped = ticks.groupBy(*MESSAGE_KEY).agg(
        F.min(version()).alias("kept"), F.count("*").alias("copy_count")
    )
    columns = [
        name if name in MESSAGE_KEY else f"kept.{name}" for name in TICK_SCHEMA.names
    ]
    return grouped.select(*columns, "copy_count")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each message, breaking ties by highest delivery ID."""
    payload_columns = [name for name in TICK_SCHEMA.names if name not in MESSAGE_KEY]
    latest = F.max(F.struct(*DELIVERY_ORDER_COLUMNS, *payload_columns)).alias("newest")
    return deliveries.groupBy(*MESSAGE_KEY).agg(latest).select(*MESSAGE_KEY, "newest.*")


def upsert_deliveries(ticks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert late deliveries into the ticks. Each delivery fully replaces its message."""
    latest_deliveries = get_latest_deliveries(deliveries).select(*TICK_SCHEMA.names)
    return ticks.join(latest_deliveries, list(MESSAGE_KEY), "left_anti").unionByName(
        latest_deliveries
    )


def get_price_messages(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the deduplicated messages of the configured metric that have a valid price."""
    messages = deduplicate_messages(ticks.where(F.col("name") == settings.metric))
    return messages.where(is_valid_price(F.col("value")))
