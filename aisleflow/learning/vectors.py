"""Product embeddings by iterated random projection of the co-view graph (Chen et al., 2019).

Each vector is initialised with random signs and repeatedly replaced by the weighted sum of its
neighbours' vectors, at one join and one aggregation per hop. Unlike MLlib's Word2Vec, this holds no
vocabulary in a single process, and its result doesn't depend on the number of partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    lit,
    sequence,
    signum,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from aisleflow.analytics.walks import count_view_transitions
from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize

# Fraction of the mean vector to subtract. Keeping it below 1 prevents zero vectors.
CENTRING = 0.99


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    scaled = transform("vector", lambda x: coalesce(try_divide(x, "length"), lit(1.0)))
    return (
        vectors.withColumn("length", norm).withColumn("vector", scaled).drop("length")
    )


def _weighted_vector_sum(vector: Column, weight: Column, dim: int) -> Column:
    return array(*[F.sum(weight * vector[i]) for i in range(dim)])


def compute_product_embeddings(
    events: DataFrame, dim: int = 32, min_views: int = 5, num_hops: int = 2
) -> DataFrame:
    """Compute a unit-length co-view ``embedding`` for each product with at least ``min_views``."""
    transitions = count_view_transitions(events)
    views = materialize(
        transitions.groupBy(col("source").alias("product_id")).agg(
            F.sum("moves").alias("views")
        )
    )
    edges = transitions.dropna().toDF("centre", "product_id", "moves")
    reverse_edges = edges.select("product_id", "centre", "moves")
    self_loops = views.select("product_id", "product_id", lit(1))
    # Down-weight popular products: they co-occur with everything, so they carry less signal.
    neighbours = skew_join(
        edges.union(reverse_edges).union(self_loops), views, ["product_id"]
    )
    weight = col("moves") / sqrt("views")
    random_signs = transform(
        sequence(lit(1), lit(dim)), lambda n: signum(xxhash64("product_id", n))
    )
    vectors = views.select("product_id", random_signs.alias("vector"))
    for _ in range(num_hops):
        summed = (
            skew_join(neighbours, vectors, ["product_id"])
            .groupBy(col("centre").alias("product_id"))
            .agg(_weighted_vector_sum(col("vector"), weight, dim).alias("vector"))
        )
        vectors = materialize(_l2_normalize(summed))
    eligible = views.filter(col("views") >= min_views).join(vectors, "product_id")
    num_products, vector_sum = eligible.agg(
        count("*"), _weighted_vector_sum(col("vector"), lit(1), dim)
    ).first()
    scaled_mean = lit(
        [CENTRING * (x or 0.0) / max(num_products, 1) for x in vector_sum]
    )
    centred = eligible.withColumn(
        "vector", zip_with("vector", scaled_mean, lambda x, mean: x - mean)
    )
    embedding = col("vector").cast("array<float>").alias("embedding")
    return _l2_normalize(centred).select("product_id", "views", embedding)
