"""Absorption probabilities of a random walk, with a guaranteed relative error bound.

Each node tracks two probabilities: that a walk from it has ended in success within the steps so
far (``won``), and that it has not yet been absorbed (``open``). The limit lies between ``won`` and
``won + open``, so iteration stops once that interval is within tolerance for every node.

Plain iteration would need as many steps as the longest cycle or chain. Nodes whose open probability
decays too slowly are therefore eliminated: their edges are merged into those of their predecessors,
and the resulting self-loops are summed in closed form. This does not change the limits.

The larger the graph, the longer its slowest node takes to converge. Once most nodes have converged,
they are frozen and their two probabilities are treated as constants. The bounds remain valid.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from aisleflow.operators.joins import skew_join
from aisleflow.operators.propagation import LinearIteration
from aisleflow.sources.scratch import materialize

# A node is slow if it retains more than this fraction of its open probability after a pass.
SLOW_NODE_THRESHOLD = 0.7
# Initial limit on the edges created by eliminating a node. The limit grows while slow nodes remain.
MAX_NEW_LINKS = 64
# A node can be frozen within this fraction of the tolerance, leaving a margin for its predecessors.
FINAL_SHARE = 0.1
# Minimum fraction and number of active nodes that must have converged to make freezing worthwhile.
DEFERRED_SHARE = 0.75
DEFERRED_NODES = 10_000


def _select_independent_nodes(
    slow_nodes: DataFrame, edges: DataFrame, max_new_edges: int, seed: int
) -> DataFrame:
    """Select an independent set of slow nodes that are cheap to eliminate."""
    endpoints = edges.select(
        posexplode(array("target", "source")).alias("is_source", "node")
    )
    num_new_edges = F.sum("is_source") * F.sum(1 - col("is_source"))
    candidates = (
        skew_join(endpoints, slow_nodes, ["node"], "left_semi")
        .groupBy("node")
        .agg(num_new_edges.alias("new"))
    )
    candidates = candidates.filter(col("new").between(1, max_new_edges)).select("node")
    conflicts = edges
    for endpoint in ("source", "target"):
        conflicts = skew_join(
            conflicts, candidates.toDF(endpoint), [endpoint], "left_semi"
        )
    priorities = [xxhash64(endpoint, lit(seed)) for endpoint in ("source", "target")]
    excluded = when(priorities[0] < priorities[1], col("source")).otherwise(
        col("target")
    )
    return materialize(
        skew_join(
            candidates, conflicts.select(excluded.alias("node")), ["node"], "left_anti"
        )
    )


def _eliminate_nodes(terms: DataFrame, nodes: DataFrame) -> DataFrame:
    """Substitute the equations of ``nodes`` into the others. A null source marks the seed term."""
    substitutions = skew_join(terms, nodes.toDF("target"), ["target"], "left_semi")
    substitutions = substitutions.selectExpr(
        "target AS source", "source AS beyond", "share AS factor"
    )
    expanded = (
        skew_join(terms, substitutions, ["source"], "left")
        .groupBy("target", expr("if(factor IS NULL, source, beyond)").alias("source"))
        .agg(F.sum(expr("share * coalesce(factor, 1)")).alias("share"))
    )
    self_loops = expanded.filter("source <=> target").selectExpr(
        "target", "share AS staying"
    )
    share = col("share") / (1 - coalesce("staying", lit(0.0)))
    non_loop_terms = skew_join(
        expanded.filter("NOT source <=> target"), self_loops, ["target"], "left"
    )
    return materialize(non_loop_terms.select("target", "source", share.alias("share")))


def _build_iteration(terms: DataFrame, frozen: DataFrame | None) -> LinearIteration:
    """Build the iteration for the equations, treating frozen nodes' probabilities as constants."""
    constants = terms.filter("source IS NULL").selectExpr(
        "target AS node", "share AS won"
    )
    constants = constants.withColumn("open", lit(0.0))
    transitions = terms.filter("source IS NOT NULL")
    if frozen is None:
        return LinearIteration(constants, transitions)
    frozen_sources = frozen.withColumnRenamed("node", "source")
    frozen_terms = skew_join(transitions, frozen_sources, ["source"]).selectExpr(
        "target", "share * won", "share * open"
    )
    sums = [F.sum(name).alias(name) for name in ("won", "open")]
    constants = constants.union(frozen_terms).groupBy("node").agg(*sums)
    return LinearIteration(
        constants, skew_join(transitions, frozen_sources, ["source"], "left_anti")
    )


def compute_absorption_probabilities(
    seeds: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Return the success probability (``chance``) per ``node``, to a relative ``tolerance``.

    Zero probabilities are exact. ``seeds`` has one row per node, with its probability of immediate
    success in ``seed``. ``edges`` has the transition probability ``share`` from ``target`` to
    ``source``. An absorbing state must be reachable from every node.
    """
    terms = edges.select("target", "source", "share")
    terms = materialize(terms.union(seeds.selectExpr("node", "NULL", "double(seed)")))

    won_prob, open_prob = col("won"), col("open")
    is_unconverged = open_prob > tolerance * won_prob
    is_slow = is_unconverged & (open_prob > SLOW_NODE_THRESHOLD * col("open_before"))
    is_final = open_prob <= FINAL_SHARE * tolerance * won_prob
    solver = _build_iteration(terms, None)
    hash_seeds = count()
    frozen = None
    state = solver.resume(solver.seeds.withColumn("open", 1 - won_prob))
    num_reached = -1
    num_stalls = 0
    while True:
        state = solver.next_pass(state)
        nodes = solver.of_nodes(state)
        conditions = [
            lit(True),
            is_final,
            won_prob > 0,
            is_unconverged & (won_prob > 0),
            is_slow & (won_prob > 0),
        ]
        counts = nodes.agg(*map(count_if, [*conditions, is_slow])).first()
        prev_num_reached, (
            num_active,
            num_final,
            num_reached,
            num_unconverged,
            *slow_counts,
        ) = (num_reached, counts)
        # Once a pass reaches no new node, any success probability that is still zero stays zero.
        all_reached = num_reached == prev_num_reached
        if all_reached and not num_unconverged:
            probability = when(won_prob > 0, won_prob / (1 - open_prob)).otherwise(0.0)
            active_nodes = solver.result(state, "won", "open")
            all_nodes = active_nodes if frozen is None else active_nodes.union(frozen)
            return all_nodes.select("node", probability.alias("chance"))
        if slow_counts[0 if all_reached else 1]:
            num_stalls += 1
            slow_nodes = solver.result(state.filter(is_slow))
            for _ in range(2 * num_stalls):
                transitions = terms.filter("source IS NOT NULL")
                to_eliminate = _select_independent_nodes(
                    slow_nodes,
                    transitions,
                    MAX_NEW_LINKS * num_stalls**2,
                    next(hash_seeds),
                )
                if to_eliminate.isEmpty():
                    break
                terms = _eliminate_nodes(terms, to_eliminate)
            solver = _build_iteration(terms, frozen)
            state = solver.resume(nodes)
        elif num_final >= max(DEFERRED_NODES, DEFERRED_SHARE * num_active):
            converged = solver.result(state.filter(is_final), "won", "open")
            num_reached -= converged.filter(won_prob > 0).count()
            frozen = converged if frozen is None else frozen.union(converged)
            targets = converged.selectExpr("node AS target")
            terms = materialize(skew_join(terms, targets, ["target"], "left_anti"))
            solver = _build_iteration(terms, frozen)
            state = solver.resume(nodes.filter(~is_final))
