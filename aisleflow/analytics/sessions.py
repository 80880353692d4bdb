"""Session-level analytics. All functions take staged events."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    pmod,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from aisleflow.functions.clock import to_millis
from aisleflow.functions.events import (
    ADD_TO_CART,
    BEGIN_CHECKOUT,
    DROP,
    EVENT_ORDER,
    PAGE_VIEW,
    PURCHASE,
    VIEW_ITEM,
    is_action,
    event_order_struct,
)
from aisleflow.functions.labels import matching_labels
from aisleflow.functions.money import amount, cents, line_cents, sum_cents
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ordered import running_sum, with_neighbours, with_running
from aisleflow.operators.ranking import exact_quantiles

# The actions that may follow each action in a session.
ALLOWED_TRANSITIONS = {
    PAGE_VIEW: (VIEW_ITEM,),
    VIEW_ITEM: (VIEW_ITEM, ADD_TO_CART),
    ADD_TO_CART: (VIEW_ITEM, BEGIN_CHECKOUT),
    BEGIN_CHECKOUT: (PURCHASE,),
    PURCHASE: (VIEW_ITEM,),
}


def with_adjacent_events(
    events: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``columns`` per session.

    Input columns are pruned to ``columns``, ``keep``, the session id, event time and event id.
    """
    projected = events.select(
        *dict.fromkeys(["session_id", *EVENT_ORDER, *columns, *keep])
    )
    return with_neighbours(projected, ["session_id"], EVENT_ORDER, None, *columns)


def aggregate_sessions(
    events: DataFrame, first_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per session with ``aggs`` and its first event's time, id and ``first_cols``."""
    first_event = F.min(event_order_struct(*first_cols)).alias("_first")
    sessions = events.groupBy("session_id").agg(first_event, *aggs)
    return sessions.select("*", "_first.*").drop("_first")


def count_actions() -> list[Column]:
    """Return aggregate expressions that count views, cart additions and purchases."""
    return [
        count_if(is_action(VIEW_ITEM)).alias("views"),
        count_if(is_action(ADD_TO_CART)).alias("cart_adds"),
        count_if(is_action(PURCHASE)).alias("purchases"),
    ]


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Build the session mart: source, start and end times, action and product counts, revenue."""
    first_cols = ["user_id", "utm_source", "device_category"]
    sessions = aggregate_sessions(
        events,
        first_cols,
        F.max("event_time").alias("ended_at"),
        count("*").alias("events"),
        *count_actions(),
        count_distinct("product_id").alias("products"),
        amount(sum_cents(cents("cart_total"), is_action(PURCHASE))).alias("revenue"),
    )
    measures = [
        "ended_at",
        "events",
        "views",
        "cart_adds",
        "purchases",
        "products",
        "revenue",
    ]
    return sessions.select(
        "session_id", *first_cols, col("event_time").alias("started_at"), *measures
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute action transition counts and shares. A session's last event leads to ``drop``."""
    counts = (
        with_adjacent_events(events, "event_name")
        .groupBy(
            col("event_name").alias("from_event"),
            coalesce("following.event_name", lit(DROP)).alias("to_event"),
        )
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy("from_event").agg(F.sum("n").alias("total"))
    share = (col("n") / col("total")).alias("share")
    return skew_join(counts, totals, ["from_event"]).select(*counts.columns, share)


def broken_rules(allowed: Mapping[str, Sequence[str]] = ALLOWED_TRANSITIONS) -> Column:
    """Return the names of the session rules an event violates. Requires ``previous.event_name``."""
    current = col("event_name")
    previous = col("previous.event_name")
    is_allowed = coalesce(
        *[
            when(previous == src, current.isin(*targets))
            for src, targets in allowed.items()
        ],
        lit(False),
    )
    return matching_labels(
        bad_start=col("previous").isNull() & ~is_action(PAGE_VIEW),
        bad_transition=col("previous").isNotNull() & ~is_allowed,
        missing_transaction=is_action(PURCHASE) & col("transaction_id").isNull(),
        stray_transaction=~is_action(PURCHASE) & col("transaction_id").isNotNull(),
        missing_product=is_action(VIEW_ITEM, ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE)
        & col("product_id").isNull(),
    )


def find_rule_violations(
    events: DataFrame, allowed: Mapping[str, Sequence[str]] = ALLOWED_TRANSITIONS
) -> DataFrame:
    """Return one row per event and violated session rule."""
    rule = explode(broken_rules(allowed)).alias("rule")
    adjacent = with_adjacent_events(
        events, "event_name", keep=["transaction_id", "product_id"]
    )
    return adjacent.select("session_id", "event_id", rule)


def compute_running_cart_totals(events: DataFrame) -> DataFrame:
    """Compare each event's reported cart total with the session's running sum of cart additions.

    The shop never empties a cart, so a purchase does not reset the running sum.
    """
    amounts = events.select(
        "event_id",
        "session_id",
        "event_time",
        cents("cart_total").alias("reported"),
        when(is_action(ADD_TO_CART), line_cents()).alias("added"),
    )
    return with_running(
        amounts, ["session_id"], EVENT_ORDER, expected=running_sum(col("added"))
    ).select(
        "event_id",
        "session_id",
        "event_time",
        amount(col("reported")).alias("reported_cart_total"),
        amount(col("expected")).alias("expected_cart_total"),
        (col("reported") == col("expected")).alias("agrees"),
    )


def find_abandoned_carts(events: DataFrame) -> DataFrame:
    """Return the count and value of cart additions with no subsequent purchase, per session."""

    def last_event(action: str) -> Column:
        return F.max(when(is_action(action), event_order_struct()))

    last_events = (
        events.filter(is_action(BEGIN_CHECKOUT, PURCHASE))
        .groupBy("session_id")
        .agg(
            last_event(BEGIN_CHECKOUT).alias("last_checkout"),
            last_event(PURCHASE).alias("last_purchase"),
        )
    )

    def precedes(event_col: str) -> Column:
        return coalesce(event_order_struct() < col(event_col), lit(False))

    return (
        skew_join(
            events.filter(is_action(ADD_TO_CART)), last_events, ["session_id"], "left"
        )
        .filter(~precedes("last_purchase"))
        .groupBy("session_id")
        .agg(
            F.max(event_order_struct("user_id"))["user_id"].alias("user_id"),
            F.max("event_time").alias("last_added_at"),
            count("*").alias("abandoned_adds"),
            amount(F.sum(line_cents())).alias("abandoned_value"),
            bool_or(precedes("last_checkout")).alias("reached_checkout"),
        )
    )


def compute_time_to_purchase(events: DataFrame) -> DataFrame:
    """Compute exact quantiles of the time to a session's first purchase, by source and device."""
    group_cols = ["utm_source", "device_category"]
    first_purchase_at = F.min(when(is_action(PURCHASE), col("event_time"))).alias(
        "bought_at"
    )
    durations = (
        aggregate_sessions(events, group_cols, first_purchase_at)
        .filter(col("bought_at").isNotNull())
        .withColumn("wait", to_millis(col("bought_at")) - to_millis(col("event_time")))
    )
    quantiles = {"p50_ms": Fraction(1, 2), "p90_ms": Fraction(9, 10)}
    return exact_quantiles(durations, group_cols, "wait", quantiles).select(
        *group_cols,
        col("size").alias("sessions"),
        *quantiles,
        col("mean").alias("mean_ms"),
    )


def compute_landing_page_metrics(events: DataFrame) -> DataFrame:
    """Count sessions, bounces and converting sessions by landing page and campaign.

    URLs are parsed with regular expressions because ``parse_url`` fails on malformed ones.
    """

    def extract_url_part(pattern: str) -> Column:
        url = substring_index("page_url", "#", 1)
        return nullif(regexp_extract(url, pattern, 1), lit(""))

    has_purchase = bool_or(is_action(PURCHASE)).alias("bought")
    return (
        aggregate_sessions(
            events, ["page_url"], count("*").alias("events"), has_purchase
        )
        .withColumn("landing_page", extract_url_part(r"\A([^?]*)"))
        .withColumn(
            "campaign", extract_url_part(r"(?s)\A[^?]*\?(?:.*?&)??utm_campaign=([^&]*)")
        )
        .groupBy("landing_page", "campaign")
        .agg(
            count("*").alias("sessions"),
            count_if(col("events") == 1).alias("bounces"),
            count_if("bought").alias("buying_sessions"),
        )
    )


def sample(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample whole sessions deterministically by hashing the session id and the seed."""
    buckets = 1_000_000
    return events.filter(
        pmod(xxhash64(lit(seed), "session_id"), lit(buckets)) < fraction * buckets
    )
