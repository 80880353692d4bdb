"""Conversion funnel: total, view, add-to-cart and purchase session counts per traffic source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from aisleflow.functions.events import ADD_TO_CART, PURCHASE, VIEW_ITEM, is_action
from aisleflow.operators.joins import skew_join

# Maps each funnel column to the action it counts. Steps are independent of each other.
FUNNEL_STEPS = {
    "sessions_with_views": VIEW_ITEM,
    "sessions_with_cart": ADD_TO_CART,
    "sessions_with_purchase": PURCHASE,
}


def build_step_flag_aggs() -> list[Column]:
    """Build one aggregate per funnel step that flags whether any event has the step's action."""
    return [
        bool_or(is_action(action)).alias(step) for step, action in FUNNEL_STEPS.items()
    ]


def build_funnel_count_aggs() -> list[Column]:
    """Build aggregates that count total sessions and sessions per step from step flags."""
    return [
        count("*").alias("total_sessions"),
        *[count_if(step).alias(step) for step in FUNNEL_STEPS],
    ]


def merge_step_flags(step_flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge step flags into one row per group and session."""
    return step_flags.groupBy(*by, "session_id").agg(
        *[bool_or(step).alias(step) for step in FUNNEL_STEPS]
    )


def compute_funnel(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute funnel counts for each group of events.

    Pre-aggregating to one row of flags per session avoids the row expansion of four distinct
    counts and distributes a skewed group across all tasks.
    """
    return (
        events.groupBy(*by, "session_id")
        .agg(*build_step_flag_aggs())
        .groupBy(*by)
        .agg(*build_funnel_count_aggs())
    )


def join_users_by_client(df: DataFrame, users: DataFrame) -> DataFrame:
    """Join each row to all users with the same ``client_id``, dropping unmatched rows."""
    has_client = col("client_id").isNotNull()
    return skew_join(df.filter(has_client), users.filter(has_client), ["client_id"])


def get_client_sources(users: DataFrame) -> DataFrame:
    """Return the distinct ``client_id`` and ``utm_source`` pairs across all users."""
    return users.select("client_id", "utm_source").distinct()


def attribute_sessions(
    events: DataFrame, client_sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return step flags per session and traffic source.

    Events are pre-aggregated before the join to the output of :func:`get_client_sources`.
    """
    session_flags = events.groupBy(*by, "client_id", "session_id").agg(
        *build_step_flag_aggs()
    )
    return merge_step_flags(
        join_users_by_client(session_flags, client_sources), [*by, "utm_source"]
    )


def conversion_funnel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the funnel by the ``utm_source`` of the current users on each event's client.

    The event's own source is ignored. Sessions whose client is no longer any user's current client
    are excluded, and sessions on a shared client count under each of its users' sources.
    """
    sessions = attribute_sessions(events, get_client_sources(users))
    return sessions.groupBy("utm_source").agg(*build_funnel_count_aggs())
