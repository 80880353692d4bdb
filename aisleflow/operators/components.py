"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the node with the minimum hash among itself and its neighbours.
The graph shrinks by a constant factor, so even a chain takes a logarithmic number of passes, each
on fewer edges. The neighbours of a high-degree node are only aggregated or joined, never collected
into an array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize


def _normalize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    non_loop_edges = edges.filter(col(a) != col(b))
    return non_loop_edges.select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node that has an edge to another node. Each
    component is labelled with one of its nodes.
    """
    edges = materialize(_normalize_edges(edges, "a", "b"))
    leaders_by_pass = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
            )
        edges = materialize(_normalize_edges(edges, "leader_a", "leader_b"))
    labels = edges.toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        merged = skew_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = merged.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
