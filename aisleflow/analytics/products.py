"""Product reports: best sellers, similarity and market basket analysis. All take staged events."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from aisleflow.functions.events import (
    ADD_TO_CART,
    PURCHASE,
    VIEW_ITEM,
    is_action,
    event_order_struct,
)
from aisleflow.operators.itemsets import frequent_itemsets
from aisleflow.operators.overlaps import find_overlapping_pairs
from aisleflow.operators.ranking import top_per_key
from aisleflow.sources.scratch import materialize


def filter_product_events(events: DataFrame, *actions: str) -> DataFrame:
    """Return events that match the given actions and have a non-null product ID."""
    return events.filter(is_action(*actions) & col("product_id").isNotNull())


def _build_baskets(events: DataFrame, action: str) -> DataFrame:
    """Return the distinct session (``group``) and product (``item``) pairs for an action."""
    basket_items = filter_product_events(events, action).select(
        "session_id", "product_id"
    )
    return materialize(basket_items.toDF("group", "item").distinct())


def get_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per category by buying sessions, using each one's latest category."""
    metric_actions = {
        "viewing_sessions": VIEW_ITEM,
        "carting_sessions": ADD_TO_CART,
        "buying_sessions": PURCHASE,
    }
    products = (
        events.filter(col("product_id").isNotNull())
        .groupBy("product_id", "session_id")
        .agg(
            F.max(event_order_struct("category")).alias("newest"),
            *[
                bool_or(is_action(action)).alias(name)
                for name, action in metric_actions.items()
            ],
        )
        .groupBy("product_id")
        .agg(
            F.max("newest")["category"].alias("category"),
            *[count_if(name).alias(name) for name in metric_actions],
        )
    )
    order_by = [desc("buying_sessions"), desc("carting_sessions"), "product_id"]
    conversion_rate = try_divide("buying_sessions", "viewing_sessions").alias(
        "conversion"
    )
    ranked = top_per_key(products, ["category"], order_by, top_n, "product_rank")
    return ranked.select(
        "category", "product_rank", "product_id", *metric_actions, conversion_rate
    )


def find_cart_product_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` carts, with confidence and lift."""
    basket_items = _build_baskets(events, ADD_TO_CART)
    min_overlap = lit(min_baskets)
    total_baskets = basket_items.agg(count_distinct("group")).scalar()
    overlap, size_a, size_b = [
        col(name).cast("double") for name in ("shared", "size_a", "size_b")
    ]
    return find_overlapping_pairs(
        basket_items, lambda *_: min_overlap, lambda _: min_overlap
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("baskets_both"),
        col("size_a").alias("baskets_a"),
        col("size_b").alias("baskets_b"),
        (overlap / size_a).alias("confidence"),
        (overlap * total_baskets / (size_a * size_b)).alias("lift"),
    )


def find_similar_products(
    events: DataFrame, min_jaccard: Fraction = Fraction(1, 5), min_sessions: int = 5
) -> DataFrame:
    """Find product pairs whose viewing sessions have a Jaccard similarity of at least ``min_jaccard``.

    Prefix and size filters prune the candidate pairs. At a threshold as low as the default, they
    prune better than MinHash LSH banding, and they produce no false negatives.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()

    def get_min_pair_overlap(size_a: Column, size_b: Column) -> Column:
        return F.ceil((size_a + size_b) * numerator / (numerator + denominator))

    def get_min_item_overlap(size: Column) -> Column:
        # Exclude products below min_sessions by requiring an overlap larger than their session count.
        min_overlap = greatest(
            F.ceil(size * numerator / denominator),
            get_min_pair_overlap(size, lit(min_sessions)),
        )
        return when(size >= min_sessions, min_overlap).otherwise(size + 1)

    return find_overlapping_pairs(
        _build_baskets(events, VIEW_ITEM), get_min_pair_overlap, get_min_item_overlap
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        expr("shared / (size_a + size_b - shared)").alias("jaccard"),
    )


def find_frequent_itemsets(
    events: DataFrame, min_support: Fraction = Fraction(1, 2000), min_baskets: int = 5
) -> DataFrame:
    """Find all sets of two or more co-viewed products that meet ``min_support`` and ``min_baskets``."""
    basket_items = _build_baskets(events, VIEW_ITEM)
    total_baskets = basket_items.select("group").distinct().count()
    threshold = max(min_baskets, ceil(total_baskets * min_support))
    return frequent_itemsets(basket_items, threshold).select(
        col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )
