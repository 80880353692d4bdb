"""Watermarked streaming queries: visits, cart reminders, checkout matches and trending products.

Each result is appended to its table once, and Spark evicts its state as the watermark advances.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    session_window,
    struct,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.clock import (
    HOUR,
    MINUTE,
    format_duration,
    from_millis,
    duration_millis,
    to_timestamp_ntz,
)
from aisleflow.functions.events import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    PURCHASE,
    VIEW_ITEM,
    is_action,
    is_valid,
)
from aisleflow.operators.ranking import top_per_key
from aisleflow.schema import FLOAT, INT, LONG, TEXT, TIME, record
from aisleflow.sources.table import MicroBatch, Table
from aisleflow.streaming.runner import StreamRun
from aisleflow.streaming.watermark import watermark_and_filter

VISITS = record(
    client_id=TEXT, started_at=TIME, ended_at=TIME, deliveries=LONG, purchases=LONG
)
REMINDERS = record(
    session_id=TEXT, added_at=TIME, due_at=TIME, user_id=TEXT, cart_total=FLOAT
)
CHECKOUT_MATCHES = record(
    checkout_offset=LONG,
    purchase_offset=LONG,
    session_id=TEXT,
    checkout_time=TIME,
    wait_ms=LONG,
    cart_total=FLOAT,
)
TRENDING = record(
    window_start=TIME, window_end=TIME, product_rank=INT, product_id=TEXT, views=LONG
)

# Event times have millisecond precision, so adding a microsecond makes an exclusive end inclusive.
_ONE_MICROSECOND = timedelta(microseconds=1)


def _is_valid_session_action(*actions: str) -> Column:
    return is_valid() & col("session_id").isNotNull() & is_action(*actions)


def start_visits(
    deliveries: DataFrame,
    table: Table,
    run: StreamRun,
    silence: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Sessionize each client's events into visits, splitting on gaps longer than ``silence``."""
    visits = (
        watermark_and_filter(deliveries, is_valid() & col("client_id").isNotNull())
        .groupBy("client_id", session_window("ts", format_duration(silence)))
        .agg(
            from_millis(F.min("event_timestamp")).alias("started_at"),
            from_millis(F.max("event_timestamp")).alias("ended_at"),
            F.count("*").alias("deliveries"),
            count_if(is_action(PURCHASE)).alias("purchases"),
        )
    )
    return run.start("visits", visits, table.append)


def start_cart_reminders(
    deliveries: DataFrame,
    table: Table,
    run: StreamRun,
    patience: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Emit a reminder when a cart has no purchase or further add-to-cart within ``patience``.

    A session window implements the timeout. An add-to-cart keeps the window open for ``patience``,
    while a purchase is included without extending it. Only the window's last add-to-cart can
    therefore trigger a reminder, and it does unless a purchase occurred at or after it.
    """
    is_cart_add = is_action(ADD_TO_CART)
    event_ms = col("event_timestamp")
    gap = when(is_cart_add, format_duration(patience + _ONE_MICROSECOND)).otherwise(
        format_duration(_ONE_MICROSECOND)
    )
    cart_event = struct(event_ms, "log_offset", "user_id", "cart_total")
    added_ms = col("addition.event_timestamp")
    reminders = (
        watermark_and_filter(
            deliveries, _is_valid_session_action(ADD_TO_CART, PURCHASE)
        )
        .groupBy("session_id", session_window("ts", gap))
        .agg(
            F.max(when(is_cart_add, cart_event)).alias("addition"),
            F.max(when(~is_cart_add, event_ms)).alias("bought_ms"),
        )
        .filter(col("bought_ms").isNull() | (col("bought_ms") < added_ms))
        .select(
            "session_id",
            from_millis(added_ms).alias("added_at"),
            from_millis(added_ms + duration_millis(patience)).alias("due_at"),
            "addition.user_id",
            "addition.cart_total",
        )
    )
    return run.start("cart_reminders", reminders, table.append)


def start_checkout_matches(
    deliveries: DataFrame,
    table: Table,
    run: StreamRun,
    within: timedelta = 15 * MINUTE,
    lanes: int = 3,
) -> StreamingQuery:
    """Join each checkout to purchases in the same session that occur up to ``within`` after it.

    The join key includes the purchase's time bucket. Each checkout is replicated to its own bucket
    and the next, so a hot session's rows are spread across tasks and compared only with rows close
    in time.

    Both sides are also salted to handle skew within a bucket. Each row gets one salt for its own
    side and is replicated across all ``lanes`` salts of the other, so each pair matches exactly
    once. This multiplies state size by ``lanes``, which must not change for an existing checkpoint.
    """
    time_bucket = floor(col("event_timestamp") / duration_millis(within))
    salt = pmod(F.hash("log_offset"), lit(lanes))
    all_salts = explode(sequence(lit(0), lit(lanes - 1)))
    checkouts = watermark_and_filter(
        deliveries, _is_valid_session_action(BEGIN_CHECKOUT)
    ).select(
        col("session_id").alias("checkout_session"),
        explode(array(time_bucket, time_bucket + 1)).alias("checkout_span"),
        salt.alias("checkout_row"),
        all_salts.alias("checkout_column"),
        col("log_offset").alias("checkout_offset"),
        col("ts").alias("checkout_ts"),
    )
    purchases = watermark_and_filter(
        deliveries, _is_valid_session_action(PURCHASE)
    ).select(
        "session_id",
        time_bucket.alias("span"),
        all_salts.alias("row"),
        salt.alias("column"),
        col("log_offset").alias("purchase_offset"),
        "ts",
        "cart_total",
    )
    checkout_ts = col("checkout_ts")
    join_conditions = [
        col("checkout_session") == col("session_id"),
        col("checkout_span") == col("span"),
        col("checkout_row") == col("row"),
        col("checkout_column") == col("column"),
        col("ts") >= checkout_ts,
        col("ts") <= checkout_ts + lit(within),
    ]
    matches = checkouts.join(purchases, join_conditions).select(
        "checkout_offset",
        "purchase_offset",
        "session_id",
        to_timestamp_ntz(checkout_ts).alias("checkout_time"),
        (unix_millis("ts") - unix_millis(checkout_ts)).alias("wait_ms"),
        "cart_total",
    )
    return run.start("checkout_matches", matches, table.append)


def start_trending_products(
    deliveries: DataFrame,
    table: Table,
    run: StreamRun,
    count: int = 5,
    length: timedelta = HOUR,
    every: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Rank the most viewed products in each sliding window.

    All counts for a window are emitted in the same micro-batch, so ranking is done per batch.
    """
    is_view = is_valid() & is_action(VIEW_ITEM) & (col("product_id") != "")
    view_counts = (
        watermark_and_filter(deliveries, is_view)
        .groupBy(
            window("ts", format_duration(length), format_duration(every)), "product_id"
        )
        .agg(F.count("*").alias("views"))
        .withColumn("window_start", to_timestamp_ntz(col("window.start")))
        .withColumn("window_end", to_timestamp_ntz(col("window.end")))
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        order_by = [desc("views"), "product_id"]
        table.append(
            top_per_key(batch_df, ["window_start"], order_by, count, "product_rank"),
            batch,
        )

    return run.start("trending_products", view_counts, write_batch)
