"""Attribution of purchases to traffic sources. Both models take staged events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from aisleflow.analytics.sessions import aggregate_sessions
from aisleflow.functions.clock import WEEK
from aisleflow.functions.events import (
    EVENT_ORDER,
    PURCHASE,
    is_action,
    event_order_struct,
)
from aisleflow.functions.money import amount, cents
from aisleflow.operators.joins import skew_join
from aisleflow.operators.markov import compute_walk_expectations
from aisleflow.operators.ordered import running_sum, with_neighbours, with_running
from aisleflow.sources.scratch import materialize

TOUCHES_PER_BUCKET = 100_000

# No decimal type covers the full float range, so credit is split across three columns by purchase
# magnitude. Each band is (inclusive lower bound, exclusive upper bound, unit), in cents.
_MAGNITUDE_BANDS = {
    "usual": (0.0, 1e16, 1.0),
    "large": (1e16, 1e28, 1e12),
    "huge": (1e28, 1e41, 1e24),
}

# Marker types on a user's timeline, in tie-break order for equal timestamps.
_SPAN_OPENS, _TOUCH, _SPAN_CLOSES = range(3)


def _build_touch_timeline(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Union touches with each purchase's lookback bounds and add a running touch count per user."""
    touches = (
        events.groupBy("user_id", "session_id")
        .agg(F.min(event_order_struct("utm_source")).alias("first"))
        .select("user_id", "first.*", lit(_TOUCH).alias("mark"))
    )

    def build_boundary(timestamp: Column, marker: int) -> Column:
        return struct(timestamp.alias("event_time"), lit(marker).alias("mark"))

    event_time = col("event_time")
    boundaries = inline(
        array(
            build_boundary(event_time - lit(lookback), _SPAN_OPENS),
            build_boundary(event_time, _SPAN_CLOSES),
        )
    )
    lookback_bounds = events.filter(is_action(PURCHASE)).select(
        "user_id", "event_id", cents("cart_total").alias("cents"), boundaries
    )
    return with_running(
        touches.unionByName(lookback_bounds, allowMissingColumns=True),
        ["user_id"],
        ["event_time", "mark", "event_id"],
        touch=running_sum((col("mark") == _TOUCH).cast("long")),
    )


def _build_attribution_entries(timeline: DataFrame) -> DataFrame:
    """Emit three entries per purchase: at its first touch, its last touch and its last touch + 1.

    A purchase without touches is attributed to touch index -1, which has no source.
    """
    count_at_start = F.min("touch")
    count_at_end = F.max("touch")
    touch_ranges = (
        timeline.filter(col("mark") != _TOUCH)
        .groupBy("user_id", "event_id", "cents")
        .agg(
            when(count_at_end > count_at_start, count_at_start + 1)
            .otherwise(-1)
            .alias("first"),
            when(count_at_end > count_at_start, count_at_end)
            .otherwise(-1)
            .alias("last"),
        )
    )
    first = col("first")
    last = col("last")
    value = col("cents")

    def compute_credit_delta(band: str, sign: int) -> Column:
        # Decimals cancel exactly, so no rounding error leaks into touches after the range.
        lower_bound, upper_bound, unit = _MAGNITUDE_BANDS[band]
        scaled_value = when(
            (F.abs(value) >= lower_bound) & (F.abs(value) < upper_bound),
            sign * value / unit,
        )
        return (scaled_value / (last - first + 1)).cast("decimal(38,14)").alias(band)

    def build_entry(
        touch_index: Column, first_weight: int, last_weight: int, sign: int
    ) -> Column:
        return struct(
            touch_index.alias("touch"),
            (value * first_weight).alias("as_first"),
            (value * last_weight).alias("as_last"),
            *[compute_credit_delta(band, sign) for band in _MAGNITUDE_BANDS],
            lit(sign).alias("spans"),
        )

    entries = array(
        build_entry(first, 1, 0, 1),
        build_entry(last, 0, 1, 0),
        build_entry(last + 1, 0, 0, -1),
    )
    return touch_ranges.select("user_id", inline(entries))


def compute_multi_touch_attribution(
    events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch and linear attribution.

    A touch is a user's first event in a session. A purchase credits that user's touches in the
    preceding ``lookback`` window. Purchases are never joined to touches, which would be quadratic
    for a shared account. Instead, touches are indexed so that each purchase covers an index range,
    and a running sum distributes its credit over that range.
    """
    timeline = materialize(_build_touch_timeline(events, lookback))
    touches = timeline.filter(col("mark") == _TOUCH).select(
        "user_id", "touch", "utm_source"
    )
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("as_first", "as_last", "spans", *_MAGNITUDE_BANDS)
    ]
    touch_totals = (
        touches.unionByName(
            _build_attribution_entries(timeline), allowMissingColumns=True
        )
        .groupBy("user_id", "touch")
        .agg(F.max("utm_source").alias("utm_source"), *sum_aggs)
    )
    attributed_touches = with_running(
        touch_totals,
        ["user_id"],
        ["touch"],
        floor(col("touch") / TOUCHES_PER_BUCKET),
        open_spans=running_sum(col("spans")),
        **{f"all_{band}": running_sum(col(band)) for band in _MAGNITUDE_BANDS},
    ).withColumn(
        "linear",
        sum(col(f"all_{band}") * unit for band, (*_, unit) in _MAGNITUDE_BANDS.items()),
    )

    def sum_revenue(column: str) -> Column:
        return amount(F.sum(coalesce(col(column).cast("double"), lit(0.0))))

    return (
        attributed_touches.filter(col("open_spans") > 0)
        .groupBy("utm_source")
        .agg(
            sum_revenue("as_first").alias("first_touch_revenue"),
            sum_revenue("as_last").alias("last_touch_revenue"),
            sum_revenue("linear").alias("linear_revenue"),
        )
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute each source's Markov removal effect: the share of conversions lost without it.

    A user's sessions form journeys, each ending at a purchase or at the user's last session.
    Removing a source loses the journeys that reach it and then convert. The chain is built from
    complete journeys, so a source's expected visits equal its observed sessions. The probability
    of reaching it is that count divided by the expected visits to it on a walk that starts there.
    A single solve therefore covers all sources.
    """
    has_purchase = bool_or(is_action(PURCHASE)).alias("bought")
    sessions = aggregate_sessions(
        events, ["user_id", "utm_source"], has_purchase
    ).withColumn("state", to_json(array("utm_source")))
    next_state = when(~col("bought"), col("following.state")).alias("target")
    transition_counts = materialize(
        with_neighbours(sessions, ["user_id"], EVENT_ORDER, None, "state")
        .groupBy("state", "utm_source", next_state)
        .agg(count("*").alias("moves"), count_if("bought").alias("conversions"))
    )
    states = transition_counts.groupBy("state", "utm_source").agg(
        F.sum("moves").alias("sessions"),
        (F.sum("conversions") / F.sum("moves")).alias("reward"),
    )
    transition_probs = skew_join(
        transition_counts.drop("utm_source").dropna(), states, ["state"]
    ).withColumn("share", col("moves") / col("sessions"))
    lost_conversions = col("sessions") / col("own_visits") * col("reward")
    effects = materialize(
        states.drop("reward")
        .join(compute_walk_expectations(states, transition_probs), "state")
        .withColumn(
            "removal_effect",
            try_divide(
                lost_conversions, transition_counts.agg(F.sum("conversions")).scalar()
            ),
        )
        .select("utm_source", "sessions", "removal_effect")
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", try_divide("removal_effect", total_effect)
    )
