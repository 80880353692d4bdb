"""Reports on users and clients."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullif,
    struct,
)

from aisleflow.functions.clock import (
    MINUTE,
    floor_millis,
    duration_millis,
    to_millis,
    week_start,
)
from aisleflow.functions.events import PURCHASE, is_action
from aisleflow.functions.money import amount, cents
from aisleflow.operators.components import connected_components
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ranking import exact_quantiles
from aisleflow.sources.scratch import materialize


def merge_with_stored_events(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the user, time and name of every event, preferring staged rows over stored ones."""
    event_struct = struct("user_id", "event_time", "event_name")
    joined = staged.select("event_id", event_struct.alias("staged")).join(
        stored.select("event_id", event_struct.alias("stored")), "event_id", "full"
    )
    return joined.select(coalesce("staged", "stored").alias("event")).select("event.*")


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts defined by first active week."""
    user_weeks = events.groupBy(
        "user_id", week_start(col("event_time")).alias("week")
    ).agg(bool_or(is_action(PURCHASE)).alias("bought"))
    # Every member is active in week 0, so the maximum weekly active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .withColumn("week_number", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_number")
        .agg(count("*").alias("active_users"), count_if("bought").alias("buyers"))
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_users"),
            "active_users",
            "buyers",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct users over each trailing window, plus new users and stickiness.

    Each active day counts its user until the window expires or their next active day begins. Each
    count is thus a running sum of entry and exit deltas, which avoids exploding users across days.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(user_window), "event_date")
    activity_intervals = (
        events.select("user_id", "event_date")
        .distinct()
        .withColumn("stay", least(days_until_next, lit(max(window_days))))
        .withColumn("new", lag("event_date").over(user_window).isNull())
        .groupBy("event_date", "stay")
        .agg(count("*").alias("users"), count_if("new").alias("new"))
    )

    def build_delta(days: int, day_offset: Column, user_delta: Column) -> Column:
        effective_date = date_add("event_date", day_offset)
        return struct(
            effective_date.alias("event_date"),
            lit(days).alias("span"),
            user_delta.alias("change"),
        )

    entries = [build_delta(days, lit(0), col("users")) for days in window_days]
    exits = [
        build_delta(days, least("stay", lit(days)), -col("users"))
        for days in window_days
    ]
    # Rows with span = 0 hold the new user counts and identify the dates that have events.
    deltas = activity_intervals.select(
        inline(array(*entries, *exits, build_delta(0, lit(0), col("new"))))
    )
    date_window = Window.orderBy("event_date")
    active_counts = [
        F.sum(str(days)).over(date_window).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        deltas.groupBy("event_date")
        .pivot("span", [0, *window_days])
        .sum("change")
        .select("event_date", *active_counts, col("0").alias("new_users"))
        .filter(col("new_users").isNotNull())
        .withColumn(
            "stickiness",
            col(f"users_{min(window_days)}d") / col(f"users_{max(window_days)}d"),
        )
    )


def compute_rfm_scores(events: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quantile. Equal values get equal scores.

    A score is 1 plus the number of exact quantiles that the value exceeds. Only those cutoffs are
    collected to the driver, so the buyers are never sorted in a single task.
    """
    buyers = materialize(
        events.filter(is_action(PURCHASE))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase_at"),
            count("*").alias("purchases"),
            F.sum(cents("cart_total")).alias("cents"),
        )
    )
    measures = {
        "recency_score": to_millis(col("last_purchase_at")),
        "frequency_score": col("purchases"),
        "spend_score": col("cents"),
    }
    measure_values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    probabilities = {
        f"cut_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    quantiles = exact_quantiles(measure_values, ["measure"], "value", probabilities)
    cutoffs = dict(quantiles.select("measure", array(*probabilities)).collect())
    scores = [
        sum(
            [(value > cutoff).cast("int") for cutoff in cutoffs.get(name, [])], lit(1)
        ).alias(name)
        for name, value in measures.items()
    ]
    spend = amount(col("cents")).alias("spend")
    return buyers.select("user_id", "last_purchase_at", "purchases", spend, *scores)


def detect_automated_clients(
    events: DataFrame, window_duration: timedelta = MINUTE, min_events: int = 30
) -> DataFrame:
    """Return clients that reach ``min_events`` within any ``window_duration``, with their peak count.

    Each client's timeline is partitioned into blocks that overlap the next by ``window_duration``.
    A window's event count is the difference of two running sums, which takes linear time where a
    sliding frame would be quadratic.
    """
    events = events.filter(col("client_id").isNotNull())
    event_ms = col("at")
    block_duration = 20 * window_duration
    blocks = array(
        floor_millis(event_ms, block_duration),
        floor_millis(event_ms - duration_millis(window_duration) + 1, block_duration),
    )
    block_window = Window.partitionBy("client_id", "block").orderBy(event_ms)

    def count_events_through(offset_ms: int) -> Column:
        return F.sum("count").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        )

    peaks = (
        events.groupBy("client_id", "event_time")
        .count()
        .withColumn("at", to_millis(col("event_time")))
        .withColumn("block", explode(array_distinct(blocks)))
        .withColumn(
            "in_span",
            count_events_through(duration_millis(window_duration) - 1)
            - count_events_through(0)
            + col("count"),
        )
        .filter(col("in_span") >= min_events)
        .groupBy("client_id")
        .agg(
            F.max("in_span").alias("peak_events"),
            min_by("event_time", struct(-col("in_span"), event_ms)).alias("peak_start"),
        )
    )
    totals = events.groupBy("client_id").agg(
        count("*").alias("events"),
        count_distinct("session_id").alias("sessions"),
        count_if(is_action(PURCHASE)).alias("purchases"),
    )
    return peaks.join(totals, "client_id")


def find_identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster users linked transitively by shared clients, labelling each by its minimum user ID.

    Every user of a client is linked to that client's minimum user ID. This connects them with one
    edge per user, regardless of how many share the client.
    """
    user_clients = materialize(
        events.filter(col("user_id") != "")
        .select("user_id", nullif("client_id", lit("")).alias("client_id"))
        .distinct()
    )
    client_anchors = (
        user_clients.dropna().groupBy("client_id").agg(F.min("user_id").alias("anchor"))
    )
    edges = materialize(
        skew_join(user_clients, client_anchors, ["client_id"], "left").drop("client_id")
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    users = materialize(
        edges.groupBy("user_id")
        .agg(count_if(col("user_id") == col("anchor")).alias("anchored_clients"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("anchored_clients").alias("cluster_clients"),
    )
    return skew_join(users, clusters, ["component"]).drop(
        "component", "anchored_clients"
    )
