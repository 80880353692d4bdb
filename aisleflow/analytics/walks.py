"""Random walks on session transition graphs: product PageRank and purchase probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from aisleflow.analytics.products import filter_product_events
from aisleflow.analytics.sessions import with_adjacent_events
from aisleflow.functions.events import PURCHASE, VIEW_ITEM, is_action
from aisleflow.operators.absorption import compute_absorption_probabilities
from aisleflow.operators.joins import skew_join
from aisleflow.operators.propagation import propagate
from aisleflow.sources.scratch import materialize

# Convergence tolerances: the maximum relative error of each score and probability.
PAGERANK_TOLERANCE = 1e-3
PROBABILITY_TOLERANCE = 1e-4


def count_view_transitions(events: DataFrame) -> DataFrame:
    """Count product view transitions from ``source`` to ``target`` (null after the last view)."""
    views = with_adjacent_events(filter_product_events(events, VIEW_ITEM), "product_id")
    edge_cols = [
        col("product_id").alias("source"),
        col("following.product_id").alias("target"),
    ]
    return materialize(views.groupBy(*edge_cols).agg(count("*").alias("moves")))


def compute_product_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank of viewed products from transitions between products.

    The mass that dangling nodes redistribute is proportional to the uniform seeds, so it is
    omitted during propagation and recovered by normalizing the totals to sum to 1.
    """
    transitions = count_view_transitions(events)
    edges = transitions.filter(col("source") != col("target"))
    out_weights = edges.groupBy("source").agg(F.sum("moves").alias("outgoing"))
    weighted_edges = skew_join(edges, out_weights, ["source"]).withColumn(
        "share", damping * col("moves") / col("outgoing")
    )
    seeds = transitions.select(
        col("source").alias("node"), lit(1).alias("seed")
    ).distinct()
    totals = propagate(
        seeds, weighted_edges, PAGERANK_TOLERANCE, first_guess=1 / (1 - damping)
    )
    score = col("total") / totals.agg(F.sum("total")).scalar()
    return totals.select(col("node").alias("product_id"), score.alias("score"))


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a walk from each (action, product) state reaches a purchase.

    Probabilities propagate backwards from the absorbing purchase states. Self-loops only delay
    the walk, so they are removed and the remaining transitions renormalized. States get numeric
    ids to avoid shuffling their names on every iteration.
    """
    state = struct("event_name", "product_id")
    transitions = materialize(
        with_adjacent_events(events, "event_name", "product_id")
        .groupBy(state.alias("state"), "following")
        .count()
    )
    changes_state = ~col("state").eqNullSafe(col("following"))
    states = materialize(
        transitions.groupBy("state")
        .agg(
            F.sum("count").alias("events"),
            F.sum(when(changes_state, col("count"))).alias("leaving"),
        )
        .select("*", "state.*", monotonically_increasing_id().alias("node"))
    )
    state_changes = transitions.filter(changes_state & col("following").isNotNull())
    edges = skew_join(
        state_changes, states.filter(~is_action(PURCHASE)), ["state"]
    ).select(
        "following",
        col("node").alias("target"),
        (col("count") / col("leaving")).alias("share"),
    )
    sources = states.select("state", "node").toDF("following", "source")
    seeds = states.select("node", is_action(PURCHASE).cast("int").alias("seed"))
    probs = compute_absorption_probabilities(
        seeds, skew_join(edges, sources, ["following"]), PROBABILITY_TOLERANCE
    )
    probability = least("chance", lit(1.0)).alias("probability")
    return states.join(probs, "node").select(
        "event_name", "product_id", "events", probability
    )
