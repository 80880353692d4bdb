"""Ordered, cubed and point-in-time variants of the conversion funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from aisleflow.analytics.sessions import aggregate_sessions
from aisleflow.functions.events import (
    ACTIONS,
    EVENT_ORDER,
    is_action,
    event_order_struct,
)
from aisleflow.operators.joins import with_version_at
from aisleflow.operators.ordered import with_range_blocks
from aisleflow.warehouse.funnel import (
    compute_funnel,
    build_funnel_count_aggs,
    build_step_flag_aggs,
)


def compute_funnel_depth(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return each session's first source and the number of ``steps`` it completed in order.

    Each block of a session's timeline is summarised independently. For every step, the summary
    holds the minimum depth required on entering the block to complete that step within it. Folding
    the summaries in order gives the session's depth, without sending all its events to one task.
    """
    preceding_window = (
        Window.partitionBy("session_id", "block")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    projected = events.select("session_id", *EVENT_ORDER, "event_name", "utm_source")
    block_events = with_range_blocks(
        projected, ["session_id"], EVENT_ORDER
    ).withColumnRenamed("_block", "block")
    min_depth_cols = [f"needs_{index}" for index in range(len(steps))]
    for index, step in enumerate(steps):
        min_depth = (
            least(lit(index), F.min(min_depth_cols[index - 1]).over(preceding_window))
            if index
            else lit(0)
        )
        block_events = block_events.withColumn(
            min_depth_cols[index], when(is_action(step), min_depth)
        )

    def update_depth(depth: Column, block: Column) -> Column:
        reached_depths = [
            when(block[name] <= depth, index + 1)
            for index, name in enumerate(min_depth_cols)
        ]
        return greatest(depth, *reached_depths)

    block_summaries = sort_array(collect_list(struct("block", *min_depth_cols)))
    return (
        block_events.groupBy("session_id", "block")
        .agg(
            F.min(event_order_struct("utm_source")).alias("first"),
            *[F.min(c).alias(c) for c in min_depth_cols],
        )
        .groupBy("session_id")
        .agg(
            F.min("first")["utm_source"].alias("utm_source"),
            aggregate(block_summaries, lit(0), update_depth).alias("reached"),
        )
    )


def compute_ordered_funnel(
    events: DataFrame, steps: Sequence[str] = ACTIONS
) -> DataFrame:
    """Count sessions per source that reach each step in order, with step-to-step conversion rates."""

    def build_step_metrics(step: int, name: str) -> Column:
        session_count = count_if(col("reached") >= step)
        previous_step_count = (
            count_if(col("reached") >= step - 1) if step > 1 else lit(0)
        )
        return struct(
            lit(step).alias("step"),
            lit(name).alias("step_name"),
            session_count.alias("sessions"),
            try_divide(session_count, previous_step_count).alias("step_rate"),
        )

    step_metrics = array(
        *[build_step_metrics(step, name) for step, name in enumerate(steps, 1)]
    ).alias("rows")
    by_source = (
        compute_funnel_depth(events, steps).groupBy("utm_source").agg(step_metrics)
    )
    return by_source.select("utm_source", inline("rows"))


def compute_funnel_cube(events: DataFrame) -> DataFrame:
    """Compute the funnel cube over each session's initial date, source and device.

    ``rolled_up`` is the grouping ID, whose bits (4 = date, 2 = source, 1 = device) distinguish
    subtotals from real nulls. Sessions are pre-aggregated to the finest grain, so only those
    aggregates are expanded into the eight grouping sets.
    """
    dimensions = ["session_date", "utm_source", "device_category"]
    base_counts = (
        aggregate_sessions(events, dimensions[1:], *build_step_flag_aggs())
        .withColumn("session_date", col("event_time").cast("date"))
        .groupBy(*dimensions)
        .agg(*build_funnel_count_aggs())
    )
    count_cols = base_counts.columns[len(dimensions) :]
    return (
        base_counts.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(c).alias(c) for c in count_cols],
        )
        .select("rolled_up", *dimensions, *count_cols)
    )


def compute_point_in_time_funnel(
    facts: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Compute the funnel by each user's source as of event time, rather than their latest source."""
    versioned = with_version_at(
        facts, user_history, "user_id", "event_time", ["utm_source"]
    )
    enriched = versioned.withColumns(
        {
            "has_version": col("version").isNotNull(),
            "utm_source": col("version.utm_source"),
        }
    )
    return compute_funnel(enriched, ["has_version", "utm_source"])
