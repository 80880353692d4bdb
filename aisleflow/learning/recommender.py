"""Product recommendations based on user category affinity and product popularity.

A product's score is the estimated probability that the user interacts with it next: the user's
smoothed share of interest in its category, times the product's share of that category. All users
therefore rank products identically within a category. A user's best unseen products are near the
top of their categories' popularity rankings or the global ranking, so the exact top-k can be found
without scoring every user against the full catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    when,
)

from aisleflow.analytics.products import filter_product_events
from aisleflow.functions.events import (
    ADD_TO_CART,
    PURCHASE,
    VIEW_ITEM,
    is_action,
    event_order_struct,
)
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ordered import running_sum, with_running
from aisleflow.operators.ranking import top_per_key
from aisleflow.sources.scratch import materialize

# Implicit feedback weights. Only the maximum weight per user and product is counted.
ACTION_WEIGHTS = {VIEW_ITEM: 1, ADD_TO_CART: 2, PURCHASE: 3}

# Prior weight that smooths each user's category affinity towards global popularity.
PRIOR_INTEREST = 10.0

# Heavy users need many candidate ranks, so these are split into buckets spread across tasks.
RANKS_PER_BUCKET = 1_000


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (``shelf``): its category, and global (empty array)."""
    category_scope = array("category")
    return df.withColumn(
        "shelf", explode(array(category_scope, F.slice(category_scope, 1, 0)))
    )


def recommend(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring unseen products for each user in the staged events."""
    action_weight = coalesce(
        *[when(is_action(name), weight) for name, weight in ACTION_WEIGHTS.items()]
    )
    interactions = materialize(
        filter_product_events(events, *ACTION_WEIGHTS)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(action_weight).alias("interest"),
            F.max(event_order_struct("category")).alias("newest"),
        )
    )
    # Most products tie at low popularity, so rank over sampled range partitions to avoid skew.
    sort_keys = ["shortfall", "product_id"]
    products = materialize(
        interactions.groupBy("product_id")
        .agg(
            F.max("newest")["category"].alias("category"),
            F.sum("interest").alias("popularity"),
        )
        .withColumn("shortfall", -col("popularity"))
        .repartitionByRange(*sort_keys)
        .withColumn("range", spark_partition_id())
    )
    ranked_products = with_running(
        _explode_ranking_scopes(products),
        ["shelf"],
        sort_keys,
        col("range"),
        place=running_sum(lit(1)),
    )
    scope_totals = (
        _explode_ranking_scopes(products)
        .groupBy("shelf")
        .agg(F.sum("popularity").alias("total"))
    )
    affinities = (
        _explode_ranking_scopes(skew_join(interactions, products, ["product_id"]))
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("known"), F.sum("interest").alias("interest"))
    )
    affinities = materialize(skew_join(affinities, scope_totals, ["shelf"]))
    start_rank = col("first")
    max_rank = col("known") + top_k
    bucket_starts = explode(sequence(lit(1), max_rank, lit(RANKS_PER_BUCKET)))
    rank_buckets = affinities.withColumn("first", bucket_starts).repartition(
        "user_id", "first"
    )
    ranks = explode(
        sequence(start_rank, least(start_rank + RANKS_PER_BUCKET - 1, max_rank))
    )
    candidate_ranks = rank_buckets.select("user_id", "shelf", ranks.alias("place"))
    candidates = (
        skew_join(candidate_ranks, ranked_products, ["shelf", "place"])
        .join(interactions, ["user_id", "product_id"], "left_anti")
        .select("user_id", "product_id", "popularity", array("category").alias("shelf"))
        .distinct()
    )
    category_weights = affinities.select(
        "user_id", "shelf", expr("interest / total").alias("own_pull")
    )
    global_weights = affinities.filter(size("shelf") == 0).select(
        "user_id", (PRIOR_INTEREST / col("total")).alias("shop_pull"), "interest"
    )
    combined_weight = coalesce("own_pull", lit(0.0)) + col("shop_pull")
    scored = skew_join(candidates, category_weights, ["user_id", "shelf"], "left")
    scored = skew_join(scored, global_weights, ["user_id"]).withColumn(
        "score",
        col("popularity") * combined_weight / (col("interest") + PRIOR_INTEREST),
    )
    top_products = top_per_key(
        scored, ["user_id"], [desc("score"), "product_id"], top_k, "product_rank"
    )
    return top_products.select("user_id", "product_rank", "product_id", "score")
