"""Shopper segmentation using k-means on session, view, cart add and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from aisleflow.analytics.sessions import count_actions
from aisleflow.session import run_in_parallel
from aisleflow.sources.scratch import materialize

FEATURE_COLUMNS = ("sessions", "views", "cart_adds", "purchases")
MAX_ITERATIONS = 1_000


def segment_shoppers(
    events: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return each user's activity counts and ``segment``, clustered on standardised log counts.

    Many users have identical counts, so only distinct feature vectors are clustered, weighted by
    user count. The lowest-cost model from ``num_runs`` seeded runs is used.
    """
    session_count = count_distinct("session_id").alias("sessions")
    users = materialize(events.groupBy("user_id").agg(session_count, *count_actions()))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    log_counts = [log1p(name) for name in FEATURE_COLUMNS]
    stats = users.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_counts]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(log_counts, stats)
    ]
    features = array_to_vector(array(*scaled))
    points = materialize(users.groupBy(*FEATURE_COLUMNS).count()).withColumn(
        "features", features
    )
    kmeans = partial(
        KMeans, k=num_segments, weightCol="count", predictionCol="segment", tol=1e-2
    )
    fit_fns = [
        kmeans(seed=seed, maxIter=MAX_ITERATIONS).fit for seed in range(num_runs)
    ]
    models = run_in_parallel(
        events.sparkSession, *[partial(fit, points) for fit in fit_fns]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments did not converge in {MAX_ITERATIONS} iterations"
        )
    return best_model.transform(users.withColumn("features", features)).drop("features")
