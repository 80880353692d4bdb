"""Constants and column expressions for shop events."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, when

from aisleflow.functions.clock import from_millis, time_bucket, to_millis

# Shopper actions, in funnel order.
PAGE_VIEW = "page_view"
VIEW_ITEM = "view_item"
ADD_TO_CART = "add_to_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
ACTIONS = (PAGE_VIEW, VIEW_ITEM, ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE)

# Terminal state that follows the last event of a session.
DROP = "drop"

# Sort order of staged events. The id breaks ties within the same millisecond.
EVENT_ORDER = ("event_time", "event_id")

# Maximum time range of one session's or user's events that a single task sorts.
TIMELINE_BUCKET_WIDTH = timedelta(minutes=10)

# Timestamps are 64-bit microseconds and overflow slightly above this many milliseconds.
MAX_EPOCH_MILLIS = 9 * 10**15


def is_valid() -> Column:
    """Check whether a delivery is valid. Only a null user id or cart total dead-letters it."""
    return col("user_id").isNotNull() & col("cart_total").isNotNull()


def is_action(*names: str) -> Column:
    """Check whether the event name exactly matches one of ``names``."""
    return col("event_name").isin(*names)


def safe_epoch_millis() -> Column:
    """Return ``event_timestamp``, or null if it would overflow a timestamp and fail the job."""
    epoch_millis = col("event_timestamp")
    return when(epoch_millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), epoch_millis)


def event_time() -> Column:
    """Return a delivery's event time, as reported by the producer."""
    return from_millis(safe_epoch_millis())


def delivery_delay() -> Column:
    """Return the milliseconds from event time to arrival. Clock skew can make this negative."""
    return to_millis(col("arrived_at")) - safe_epoch_millis()


def event_order_struct(*columns: str) -> Column:
    """Build a struct of an event's columns that sorts in event order.

    Its ``min`` and ``max`` select the first and last event of a group with a map-side combine.
    """
    return struct(*EVENT_ORDER, *columns)


def timeline_bucket() -> Column:
    """Return the time bucket index of a staged event."""
    return time_bucket(col("event_time"), TIMELINE_BUCKET_WIDTH)
