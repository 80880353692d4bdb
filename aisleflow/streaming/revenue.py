"""Revenue aggregation per user and minute, shared by the streaming job and the batch backfill."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from aisleflow.functions.clock import (
    MINUTE,
    date_key,
    format_duration,
    from_millis,
    period_end,
    to_timestamp_ntz,
)
from aisleflow.functions.events import PURCHASE, event_time, is_action, is_valid
from aisleflow.functions.money import amount, cents
from aisleflow.streaming.watermark import WATERMARK_DELAY, watermark_and_filter


def is_revenue_event() -> Column:
    """Return a predicate for valid purchases, including duplicates and those without a session."""
    return is_valid() & is_action(PURCHASE)


def aggregate_window_revenue(
    deliveries: DataFrame,
    window_size: timedelta = MINUTE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Sum the ``cart_total`` of purchases per user and tumbling window.

    Streaming queries emit each window once, when the watermark reaches its end. Batch queries
    return all windows.
    """
    window_start = to_timestamp_ntz(col("window.start"))
    return (
        watermark_and_filter(deliveries, is_revenue_event(), delay)
        .groupBy(window("ts", format_duration(window_size)), "user_id")
        .agg(F.sum(cents("cart_total")).alias("cents"))
        .select(
            window_start.alias("window_start"),
            to_timestamp_ntz(col("window.end")).alias("window_end"),
            "user_id",
            amount(col("cents")).alias("total_revenue"),
            date_key(window_start).alias("event_date"),
        )
    )


def late_purchases(
    purchases: DataFrame, watermark_ms: int, window_size: timedelta = MINUTE
) -> DataFrame:
    """Return the purchases whose window ends at or before the watermark."""
    return purchases.withColumns(
        {
            "event_time": event_time(),
            "window_end": period_end(event_time(), window_size),
            "watermark_time": from_millis(lit(watermark_ms).cast("long")),
        }
    ).filter(col("window_end") <= col("watermark_time"))
