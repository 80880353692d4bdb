"""Audit the pipeline jobs for data loss, double counting and inconsistencies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from aisleflow.functions.clock import (
    MINUTE,
    WEEK,
    floor_millis,
    from_millis,
    duration_millis,
    period_end,
    time_bucket,
)
from aisleflow.functions.events import (
    PURCHASE,
    event_time,
    is_action,
    is_valid,
    event_order_struct,
)
from aisleflow.functions.labels import matching_labels
from aisleflow.functions.money import amount, cents, sum_cents
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ordered import running_max, with_neighbours, with_running
from aisleflow.warehouse.dimensions import SNAPSHOT_PERIOD
from aisleflow.warehouse.funnel import get_client_sources
from aisleflow.warehouse.staging import ACTION_FIELDS, newest_copies

# Offsets are unique, so this also caps the number of rows that one task has to sort.
OFFSETS_PER_BLOCK = 2**22


def compute_revenue_reconciliation(clean_df: DataFrame) -> DataFrame:
    """Split daily raw purchase revenue into duplicate, sessionless and fact revenue.

    The stream sums every delivery, while the facts contain only deduplicated events with a session.
    """

    def select_purchases(df: DataFrame, deduplicated: bool) -> DataFrame:
        return df.filter(is_action(PURCHASE)).select(
            event_time().cast("date").alias("event_date"),
            cents("cart_total").alias("cents"),
            col("session_id").isNotNull().alias("has_session"),
            lit(deduplicated).alias("kept"),
        )

    cart_cents = col("cents")
    is_deduped = col("kept")
    has_session = col("has_session")
    return (
        select_purchases(clean_df, deduplicated=False)
        .union(
            select_purchases(newest_copies(clean_df, ACTION_FIELDS), deduplicated=True)
        )
        .groupBy("event_date")
        .agg(
            count_if(~is_deduped).alias("deliveries"),
            amount(sum_cents(cart_cents, ~is_deduped)).alias("raw_revenue"),
            amount(
                sum_cents(cart_cents, ~is_deduped) - sum_cents(cart_cents, is_deduped)
            ).alias("repeated_revenue"),
            amount(sum_cents(cart_cents, is_deduped & ~has_session)).alias(
                "sessionless_revenue"
            ),
            amount(sum_cents(cart_cents, is_deduped & has_session)).alias(
                "fact_revenue"
            ),
        )
    )


def measure_watermark_lateness(
    deliveries: DataFrame, delays: Sequence[int] = (0, 20, 60, 300, 3600)
) -> DataFrame:
    """Measure what a per-record watermark would drop, by arrival date and delay in seconds.

    The maximum event time before each delivery is computed once, in blocks of offsets, and all
    delays are evaluated in a single aggregation.
    """
    event_timestamp = col("event_timestamp")
    projected_df = deliveries.select(
        "log_offset",
        event_timestamp,
        col("arrived_at").cast("date").alias("arrival_date"),
        when(is_valid() & is_action(PURCHASE), cents("cart_total")).alias("paid"),
    )
    running_max_df = with_running(
        projected_df,
        key=[],
        order=["log_offset"],
        block=floor(col("log_offset") / OFFSETS_PER_BLOCK),
        include_current=False,
        newest=running_max(event_timestamp),
    )

    def build_lateness_metrics(delay: int) -> Column:
        watermark = col("newest") - delay * 1000
        window_end = floor_millis(event_timestamp, MINUTE) + duration_millis(MINUTE)
        is_late_purchase = col("paid").isNotNull() & (window_end <= watermark)
        return struct(
            lit(delay).alias("delay_seconds"),
            "arrival_date",
            count("*").alias("deliveries"),
            count_if(event_timestamp < watermark).alias("behind_watermark"),
            count_if(is_late_purchase).alias("late_purchases"),
            amount(sum_cents(col("paid"), is_late_purchase)).alias("lost_revenue"),
        )

    metrics_by_delay = array(
        *[build_lateness_metrics(delay) for delay in delays]
    ).alias("by_delay")
    return (
        running_max_df.groupBy("arrival_date")
        .agg(metrics_by_delay)
        .select(inline("by_delay"))
    )


def find_skipped_events(
    deliveries: DataFrame, period: timedelta = SNAPSHOT_PERIOD
) -> DataFrame:
    """Find the events that incremental loads running every ``period`` would skip.

    An event is skipped when all of its deliveries are at or behind the high-water mark.
    """
    loadable_df = deliveries.filter(
        is_valid() & col("session_id").isNotNull()
    ).withColumn("run_time", period_end(col("arrived_at"), period))
    # This unpartitioned window has only one row per scheduled run.
    previous_runs_window = Window.orderBy("run_time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks_df = (
        loadable_df.groupBy("run_time")
        .agg(F.max("event_timestamp").alias("newest"))
        .select("run_time", F.max("newest").over(previous_runs_window).alias("mark"))
    )
    is_skipped = coalesce(col("event_timestamp") <= col("mark"), lit(False))
    delivery_struct = struct(
        "log_offset", "event_name", "event_timestamp", "run_time", "mark"
    )
    return (
        skew_join(loadable_df, high_water_marks_df, ["run_time"])
        .groupBy("event_id")
        .agg(
            bool_and(is_skipped).alias("lost"),
            F.min(when(is_skipped, delivery_struct)).alias("first"),
        )
        .filter("lost")
        .select(
            "event_id",
            "first.event_name",
            from_millis(col("first.event_timestamp")).alias("event_time"),
            "first.run_time",
            from_millis(col("first.mark")).alias("mark_time"),
        )
    )


def find_history_issues(history: DataFrame, key_column: str) -> DataFrame:
    """Find gaps, overlaps, empty intervals and keys with no open version in an SCD Type 2 table."""
    versions_df = history.select(
        "scd_id", col(key_column).alias("key_value"), "valid_from", "valid_to"
    )
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("following.valid_from")
    issues = matching_labels(
        gap=end < next_start,
        overlap=next_start.isNotNull() & (end.isNull() | (end > next_start)),
        empty_interval=end <= start,
    )
    ordered_df = with_neighbours(
        versions_df,
        ["key_value"],
        ["valid_from"],
        time_bucket(start, WEEK),
        "valid_from",
    )
    no_open_version_df = (
        versions_df.groupBy("key_value")
        .agg(
            max_by("scd_id", start).alias("scd_id"), bool_or(end.isNull()).alias("open")
        )
        .filter(~col("open"))
        .select("scd_id", "key_value", lit("no_open_version"))
    )
    return ordered_df.select(
        "scd_id", "key_value", explode(issues).alias("issue")
    ).union(no_open_version_df)


def measure_funnel_coverage(events: DataFrame, users: DataFrame) -> DataFrame:
    """Measure how the conversion funnel attributes sessions, grouped by first-touch source.

    The funnel attributes a session through the current user records of its clients. A session is
    omitted if there are none, reattributed if their sources differ from the original, and counted
    once per source if there are several.
    """
    client_sources_df = get_client_sources(users).filter(col("client_id").isNotNull())
    client_attribution_df = client_sources_df.select(
        "client_id", struct("utm_source").alias("credited")
    )
    session_clients_df = events.groupBy("session_id", "client_id").agg(
        F.min(event_order_struct("utm_source")).alias("first")
    )
    first_touch_df = session_clients_df.groupBy("session_id").agg(
        F.min("first")["utm_source"].alias("utm_source")
    )
    session_attribution_df = (
        skew_join(session_clients_df, client_attribution_df, ["client_id"])
        .select("session_id", "credited")
        .distinct()
    )
    matches_first_touch = col("credited").eqNullSafe(struct("utm_source"))
    attribution_count = col("times")
    has_first_touch_match = col("own")
    return (
        skew_join(first_touch_df, session_attribution_df, ["session_id"], "left")
        .groupBy("session_id", "utm_source")
        .agg(
            count("credited").alias("times"), bool_or(matches_first_touch).alias("own")
        )
        .groupBy("utm_source")
        .agg(
            count("*").alias("sessions"),
            count_if(has_first_touch_match).alias("under_own_source"),
            count_if(~has_first_touch_match & (attribution_count > 0)).alias("moved"),
            count_if(attribution_count == 0).alias("left_out"),
            count_if(attribution_count > 1).alias("counted_repeatedly"),
        )
    )
