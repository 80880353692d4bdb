"""Connected components by alternating star operations (Kiveris et al., 2014).

Edges that already form stars around their minimum node, such as per-task spanning forests, converge
in a few iterations; a chain needs a number logarithmic in its length. The edges of a high-degree
node are only aggregated or joined, never collected into an array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _run_contraction_step(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum root, then link a node's other roots to its minimum."""
    redirected = skew_join(
        edges, _min_root_per_node(edges).toDF("root", "least"), ["root"], "left"
    )
    redirected = redirected.select("node", coalesce("least", "root").alias("root"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = skew_join(redirected, _min_root_per_node(redirected), ["node"])
    return with_min_root.select(node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).count() == 0


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from ``node`` to a smaller ``root`` until each root is its component's minimum."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_run_contraction_step(edges).distinct())
    return edges
