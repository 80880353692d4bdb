"""Expected visit counts in an absorbing Markov chain, used to compute removal effects.

Visit counts are entries of the inverse of ``I - Q``, where ``Q`` is the transition matrix. The
inverse is dense, but only its diagonal is needed, and selected inversion (Takahashi et al., 1973)
computes it exactly from sparse tables. States are eliminated in batches, lowest degree first, so
the many rare states are eliminated together and hubs last. Back substitution then processes the
batches in reverse, computing entries of the inverse only for neighbouring states.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize


def _build_neighbour_pairs(terms: DataFrame) -> DataFrame:
    """Sum the probabilities ``out`` (a to b) and ``back`` (b to a) per ordered neighbour pair."""
    sums = [F.sum(name).alias(name) for name in ("out", "back")]
    return materialize(terms.toDF("a", "b", "out", "back").groupBy("a", "b").agg(*sums))


def _select_elimination_batch(pairs: DataFrame, seed: int) -> DataFrame:
    """Return the pairs of states with a lower degree than all their neighbours.

    A seeded hash breaks ties. ``leaving`` is one minus the state's self-loop probability.
    """
    rank = struct(count("*"), xxhash64("b", lit(seed)), "b").alias("rank")
    ranks = pairs.filter(col("b").isNotNull()).groupBy("b").agg(rank)
    self_loop_prob = F.max(when(col("a") == col("b"), col("out")))
    selected_states = (
        skew_join(pairs, ranks, ["b"])
        .groupBy("a")
        .agg(F.min("rank")["b"].alias("least"), (1 - self_loop_prob).alias("leaving"))
        .filter(col("a") == col("least"))
        .drop("least")
    )
    return materialize(skew_join(pairs.filter("NOT a <=> b"), selected_states, ["a"]))


def _build_two_hop_paths(batch: DataFrame) -> DataFrame:
    """Return every path from ``before`` through a ``state`` in the batch to ``after``."""
    in_edges = batch.selectExpr(
        "a AS state", "b AS before", "back / leaving AS entry", "leaving"
    )
    out_edges = batch.selectExpr("a AS state", "b AS after", "out / leaving AS exit")
    return skew_join(in_edges, out_edges, ["state"])


def _eliminate_states(pairs: DataFrame, batch: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        pairs = skew_join(
            pairs, batch.select(col("a").alias(endpoint)), [endpoint], "left_anti"
        )
    path_prob = "entry * leaving * exit"
    shortcuts = (
        f"stack(2, before, after, {path_prob}, 0D, after, before, 0D, {path_prob})"
    )
    return _build_neighbour_pairs(
        pairs.union(_build_two_hop_paths(batch).selectExpr(shortcuts))
    )


def _back_substitute_visits(visits: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the expected visits between each state in the batch and its neighbours or itself."""
    terms = """stack(3,
        state, before, exit * visits, 0D,
        after, state, visits * entry, 0D,
        state, state, exit * visits * entry, 1 / leaving) AS (after, before, returning, direct)"""
    return materialize(
        skew_join(_build_two_hop_paths(batch), visits, ["after", "before"])
        .selectExpr(terms)
        .groupBy("after", "before")
        .agg((F.sum("returning") + F.max("direct")).alias("visits"))
        .union(visits)
    )


def compute_walk_expectations(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute the expected ``own_visits`` and total ``reward`` of a walk from each ``state``.

    ``own_visits`` counts visits to the starting state. ``states`` has ``state`` (non-null string)
    and the ``reward`` per visit. ``transitions`` has ``state``, ``target`` and the probability
    ``share``. One minus the sum of a state's shares is its absorption probability.
    """
    # Model rewards as transitions to an extra null state, which is never eliminated.
    reward_expr = "stack(3, state, state, 0D, 0D, state, NULL, reward, 0D, NULL, state, 0D, reward)"
    transition_expr = "stack(2, state, target, share, 0D, target, state, 0D, share)"
    pairs = _build_neighbour_pairs(
        states.selectExpr(reward_expr).union(transitions.selectExpr(transition_expr))
    )
    batches = []
    while not (batch := _select_elimination_batch(pairs, seed=len(batches))).isEmpty():
        batches.append(batch)
        pairs = _eliminate_states(pairs, batch)
    visits = pairs.selectExpr("a AS after", "b AS before", "1D AS visits")
    for batch in reversed(batches):
        visits = _back_substitute_visits(visits, batch)
    return (
        visits.filter(col("after").isNotNull())
        .groupBy(col("after").alias("state"))
        .agg(
            expr("max(visits) FILTER (WHERE before = after) AS own_visits"),
            expr("max(visits) FILTER (WHERE before IS NULL) AS reward"),
        )
    )
