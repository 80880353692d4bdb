"""Revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, unix_date

from aisleflow.functions.events import (
    EVENT_ORDER,
    PURCHASE,
    is_action,
    event_order_struct,
)
from aisleflow.functions.money import amount, cents
from aisleflow.operators.joins import with_version_at
from aisleflow.operators.ordered import running_max, running_sum, with_running


def deduplicate_revenue_windows(revenue: DataFrame) -> DataFrame:
    """Deduplicate replayed windows, keeping the maximum revenue in ``cents`` per user and minute."""
    return (
        revenue.filter(col("user_id").isNotNull())
        .groupBy("window_start", "user_id")
        .agg(F.max(cents("total_revenue")).alias("cents"))
    )


def compute_daily_trend(revenue: DataFrame) -> DataFrame:
    """Compute daily revenue and buyers, with rolling 7-day revenue and week-over-week change."""
    daily_totals = (
        deduplicate_revenue_windows(revenue)
        .groupBy(col("window_start").cast("date").alias("revenue_date"))
        .agg(F.sum("cents").alias("cents"), count_distinct("user_id").alias("buyers"))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("revenue_date"))
    week_ago_cents = F.sum("cents").over(date_window.rangeBetween(-7, -7))
    return daily_totals.select(
        "revenue_date",
        amount(col("cents")).alias("revenue"),
        "buyers",
        amount(F.sum("cents").over(date_window.rangeBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        amount(col("cents") - week_ago_cents).alias("week_change"),
    )


def compute_net_order_values(events: DataFrame) -> DataFrame:
    """Compute each purchase's net value: its cart total minus that of the session's previous purchase.

    The shop never clears a cart, so later cart totals would otherwise double-count earlier purchases.
    """
    purchases = events.filter(is_action(PURCHASE)).select(
        "session_id", "user_id", *EVENT_ORDER, cents("cart_total").alias("gross")
    )
    return with_running(
        purchases,
        ["session_id"],
        EVENT_ORDER,
        include_current=False,
        earlier=running_sum(lit(1)),
        previous=running_max(event_order_struct("gross")),
    ).select(
        "event_id",
        "session_id",
        "user_id",
        (col("earlier") + 1).alias("purchase_number"),
        amount(col("gross")).alias("gross_value"),
        amount(col("gross") - coalesce("previous.gross", lit(0))).alias("net_value"),
    )


def join_point_in_time_prices(
    purchases: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Price each purchase using the product version valid at event time."""
    product_cols = ["scd_id", "category", "price"]
    return with_version_at(
        purchases, product_history, "product_id", "event_time", product_cols
    ).select(
        "event_id",
        "product_id",
        "event_time",
        "version.scd_id",
        "version.category",
        col("version.price").alias("listed_price"),
        (col("version.price").cast("double") * col("quantity")).alias("listed_value"),
    )
