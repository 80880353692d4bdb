"""Session anomaly scoring based on empirical tail probabilities (Li et al., 2022)."""

from collections import defaultdict
from itertools import accumulate
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    size,
    struct,
    when,
)

from aisleflow.analytics.sessions import broken_rules, with_adjacent_events
from aisleflow.functions.clock import to_millis
from aisleflow.functions.events import ADD_TO_CART, is_action
from aisleflow.functions.money import amount, cents, line_cents
from aisleflow.sources.scratch import materialize

# Signals for each anomaly type. All are non-negative, and larger values are more anomalous.
ANOMALY_SIGNALS = {
    "crawling": ("events", "product_changes", "rapid_steps"),
    "tampering": ("cart_jump", "cart_debt", "largest_quantity", "impossible_lines"),
    "tracking": ("broken_rules", "user_changes", "missing_traits", "longest_pause"),
}

RAPID_STEP_SECONDS = 2
BINS_PER_DOUBLING = 4


def _compute_session_signals(events: DataFrame) -> DataFrame:
    enriched = events.withColumns(
        {
            "at": to_millis(col("event_time")),
            "cart": cents("cart_total"),
            "added": when(is_action(ADD_TO_CART), line_cents()).otherwise(0.0),
            "impossible": (col("price") <= 0) | (col("quantity") <= 0),
            "incomplete": concat("client_id", "ip_address", "device_category").isNull(),
        }
    )
    gap_seconds = (col("at") - coalesce("previous.at", "at")) / 1000
    is_rapid = col("previous").isNotNull() & (gap_seconds < RAPID_STEP_SECONDS)
    cart_discrepancy = col("cart") - coalesce("previous.cart", lit(0.0)) - col("added")

    def count_changes(col_name: str) -> Column:
        return count_if(col(col_name) != col(f"previous.{col_name}"))

    keep_cols = ["added", "impossible", "incomplete", "quantity", "transaction_id"]
    return (
        with_adjacent_events(
            enriched,
            "at",
            "cart",
            "event_name",
            "user_id",
            "product_id",
            keep=keep_cols,
        )
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            count_changes("product_id").alias("product_changes"),
            count_if(is_rapid).alias("rapid_steps"),
            amount(F.max(F.abs(cart_discrepancy))).alias("cart_jump"),
            amount(greatest(-F.min("cart"), lit(0.0))).alias("cart_debt"),
            greatest(F.max("quantity"), lit(0)).alias("largest_quantity"),
            count_if("impossible").alias("impossible_lines"),
            F.sum(size(broken_rules())).alias("broken_rules"),
            count_changes("user_id").alias("user_changes"),
            count_if("incomplete").alias("missing_traits"),
            F.max(gap_seconds).alias("longest_pause"),
        )
    )


def _compute_surprisal(sessions: DataFrame, signals: list[str]) -> dict[str, Column]:
    """Return each signal's surprisal: -log of the fraction of sessions in the same bin or higher.

    Bins are logarithmic, so at most a few hundred histogram rows are collected to the driver.
    """
    bins = {name: floor(BINS_PER_DOUBLING * log2(col(name) + 1.0)) for name in signals}
    binned = sessions.withColumns(bins).unpivot([], signals, "signal", "bin")
    histograms = defaultdict(dict)
    for signal, bin_index, count in binned.groupBy("signal", "bin").count().collect():
        histograms[signal][bin_index] = count

    def lookup_surprisal(signal: str) -> Column:
        counts = histograms[signal] or {0: 1}
        tail_counts = list(
            accumulate(counts.get(i, 0) for i in range(max(counts), -1, -1))
        )
        surprisal_by_bin = lit(
            [log(tail_counts[-1] / n) for n in reversed(tail_counts)]
        )
        return surprisal_by_bin[bins[signal]]

    return {signal: lookup_surprisal(signal) for signal in signals}


def score_session_anomalies(events: DataFrame) -> DataFrame:
    """Score each session for crawling, cart tampering and broken tracking.

    Each anomaly type's score sums the surprisal of its signals, so a signal seen in 1 of 1,000
    sessions adds about 7. ``score`` is the highest of the three, and ``suspicion`` is its type.
    """
    sessions = materialize(_compute_session_signals(events))
    surprisals = _compute_surprisal(
        sessions, [name for names in ANOMALY_SIGNALS.values() for name in names]
    )
    scores = {
        f"{anomaly_type}_score": sum(surprisals[name] for name in names)
        for anomaly_type, names in ANOMALY_SIGNALS.items()
    }
    top_anomaly = greatest(
        *[
            struct(col(f"{name}_score").alias("score"), lit(name).alias("suspicion"))
            for name in ANOMALY_SIGNALS
        ]
    )
    scored = sessions.withColumns(scores).withColumn("worst", top_anomaly)
    return scored.select("session_id", "events", *scores, "worst.*")
