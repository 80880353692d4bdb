"""Purchase propensity, next-action and return propensity models.

Each model is trained on the staged events before a ``cutoff`` and scores the period after it,
returning the actual outcome alongside each prediction.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    log1p,
    sort_array,
    when,
    zip_with,
)

from aisleflow.analytics.sessions import with_adjacent_events
from aisleflow.functions.clock import (
    DAY,
    WEEK,
    timestamp_literal,
    duration_millis,
    to_millis,
)
from aisleflow.functions.events import (
    ACTIONS,
    DROP,
    EVENT_ORDER,
    PURCHASE,
    is_action,
    event_order_struct,
)
from aisleflow.functions.money import amount, cents
from aisleflow.learning.classifier import fit_predict_probability
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ranking import top_per_key
from aisleflow.sources.scratch import materialize

NUM_INITIAL_EVENTS = 3

OTHER = "other"
NEXT_ACTIONS = (*ACTIONS, OTHER, DROP)


def _collect_initial_events(events: DataFrame) -> DataFrame:
    """Return each session's initial events (the ``opening`` array) and first purchase time."""
    fields = [
        "event_name",
        "user_id",
        "utm_source",
        "device_category",
        "category",
        "cart",
    ]
    flagged = events.withColumns(
        {"is_purchase": is_action(PURCHASE), "cart": cents("cart_total")}
    )
    # Keeping the first N purchases and first N other events covers both outputs and bounds the array.
    earliest = top_per_key(
        flagged,
        ["session_id", "is_purchase"],
        EVENT_ORDER,
        NUM_INITIAL_EVENTS,
        "number",
    )
    sorted_events = sort_array(collect_list(event_order_struct(*fields)))
    return earliest.groupBy("session_id").agg(
        F.slice(sorted_events, 1, NUM_INITIAL_EVENTS).alias("opening"),
        F.min(when(col("is_purchase"), col("event_time"))).alias("bought_at"),
    )


def score_purchase_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict purchase probability for sessions with no purchase in their first three events.

    Features come from those events and the outcomes of the user's other sessions before the cutoff.
    """
    initial_events = col("opening")
    cutoff_ts = timestamp_literal(cutoff)
    first = get(initial_events, 0)
    last = get(initial_events, NUM_INITIAL_EVENTS - 1)
    is_past = first["event_time"] < cutoff_ts
    purchased_before_cutoff = coalesce(col("bought_at") < cutoff_ts, lit(False))
    sessions = materialize(
        _collect_initial_events(events).withColumn("user_id", first["user_id"])
    )
    user_history = sessions.groupBy("user_id").agg(
        count_if(purchased_before_cutoff).alias("buying"),
        count_if(is_past & ~purchased_before_cutoff).alias("browsing"),
    )
    has_early_purchase = array_contains(initial_events["event_name"], PURCHASE)
    eligible_sessions = sessions.filter(last.isNotNull() & ~has_early_purchase)
    examples = materialize(skew_join(eligible_sessions, user_history, ["user_id"]))
    # Exclude a training session's own outcome from the user's history to avoid target leakage.
    num_converted = col("buying") - purchased_before_cutoff.cast("int")
    num_unconverted = col("browsing") - (is_past & ~purchased_before_cutoff).cast("int")
    elapsed_seconds = (
        to_millis(last["event_time"]) - to_millis(first["event_time"])
    ) / 1000
    features = {
        "actions": array_join(initial_events["event_name"], ">"),
        "last_action": last["event_name"],
        "source": first["utm_source"],
        "device": first["device_category"],
        "category": last["category"],
        "pace": F.round(log1p(elapsed_seconds)).cast("string"),
        "cart": log1p(greatest(amount(last["cart"]), lit(0.0))),
        "buying_odds": log((num_converted + 1) / (num_unconverted + 4)),
    }
    training = examples.filter(last["event_time"] < cutoff_ts)
    return fit_predict_probability(
        examples.filter(~is_past), training, purchased_before_cutoff, features
    ).select(
        "session_id", col("bought_at").isNotNull().alias("purchased"), "probability"
    )


def _action_class(name: Column) -> Column:
    return when(name.isNull(), DROP).when(name.isin(*ACTIONS), name).otherwise(OTHER)


def next_action(
    events: DataFrame,
    cutoff: datetime,
    contexts: Sequence[tuple[str, float]] = (
        ("action", 1.0),
        ("utm_source", 100.0),
        ("device_category", 100.0),
    ),
) -> DataFrame:
    """Predict ``NEXT_ACTIONS`` probabilities per event in sessions starting at or after the cutoff.

    The model is a Markov chain with back-off. Each entry in ``contexts`` adds a conditioning
    column, and its counts are smoothed towards the previous level using the given pseudo-count.
    """
    session_starts = events.groupBy("session_id").agg(
        F.min("event_time").alias("started_at")
    )
    keys = [name for name, _ in contexts]
    input_keys = [name for name in keys if name in events.columns]
    transitions = with_adjacent_events(events, "event_name", keep=input_keys)
    examples = materialize(
        skew_join(transitions, session_starts, ["session_id"])
        .withColumn("action", _action_class(col("event_name")))
        .select(
            "event_id",
            *keys,
            _action_class(col("following.event_name")).alias("next_action"),
            (col("started_at") < timestamp_literal(cutoff)).alias("is_past"),
        )
    )
    transition_counts = materialize(
        examples.filter("is_past").groupBy(*keys, "next_action").count()
    )
    counts = array(
        *[
            F.sum((col("next_action") == a).cast("long") * col("count"))
            for a in NEXT_ACTIONS
        ]
    )

    def smooth_probabilities(pseudo_count: float) -> Column:
        total = col("seen") + pseudo_count
        return zip_with(
            "counts",
            "probabilities",
            lambda n, prior: (n + pseudo_count * prior) / total,
        )

    uniform_prior = array_repeat(lit(1 / len(NEXT_ACTIONS)), len(NEXT_ACTIONS))
    scored = examples.filter(~col("is_past")).withColumn("probabilities", uniform_prior)
    for depth, (_, pseudo_count) in enumerate(contexts, 1):
        context_counts = transition_counts.groupBy(keys[:depth]).agg(
            counts.alias("counts"), F.sum("count").alias("seen")
        )
        scored = (
            skew_join(scored, context_counts, keys[:depth], "left")
            .withColumn(
                "probabilities",
                coalesce(smooth_probabilities(pseudo_count), "probabilities"),
            )
            .drop("counts", "seen")
        )
    return scored.select("event_id", "next_action", "probabilities")


def score_return_propensity(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Predict the probability that each existing user is active within ``horizon`` after the cutoff.

    The model is trained with the cutoff moved one horizon earlier, where labels are already known.
    """
    origin = col("origin")
    event_time = col("event_time")
    origins = explode(
        array(timestamp_literal(cutoff - horizon), timestamp_literal(cutoff))
    )
    age_days = (to_millis(origin) - to_millis(col("last_at"))) / duration_millis(DAY)
    users = materialize(
        events.select(
            "user_id", "session_id", event_time, "event_name", origins.alias("origin")
        )
        .filter(event_time < origin + lit(horizon))
        .groupBy("origin", "user_id", "session_id")
        .agg(
            F.max(when(event_time < origin, event_time)).alias("last_at"),
            bool_or((event_time < origin) & is_action(PURCHASE)).alias("bought"),
            bool_or(event_time >= origin).alias("came_back"),
        )
        .withColumn("age", age_days)
        .groupBy("origin", "user_id")
        .agg(
            count("age").alias("past_sessions"),
            count_if(col("age") < horizon / DAY).alias("recent_sessions"),
            count_if("bought").alias("buying_sessions"),
            F.min("age").alias("days_away"),
            bool_or("came_back").alias("came_back"),
        )
        .filter(col("past_sessions") > 0)
    )
    feature_columns = [
        "past_sessions",
        "recent_sessions",
        "buying_sessions",
        "days_away",
    ]
    features = {f"log_{name}": log1p(name) for name in feature_columns}
    holdout = users.filter(origin == timestamp_literal(cutoff))
    training = users.filter(origin < timestamp_literal(cutoff))
    return fit_predict_probability(
        holdout, training, col("came_back"), features
    ).select("user_id", "past_sessions", "came_back", "probability")
