"""Level-wise mining of frequent itemsets of any size, using joins and counts.

MLlib's FP-growth builds and serializes trees as deep as the longest basket, so a crawler session
can cause a stack overflow. Here, a long basket only adds one to the support of candidates
generated from other baskets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from aisleflow.operators.joins import skew_join
from aisleflow.operators.overlaps import find_overlapping_pairs
from aisleflow.sources.scratch import materialize

LONG_BASKET_ITEMS = 256


def _prune_infrequent_suffixes(
    occurrences: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Keep only the tail items that are frequent with their prefix, and merge identical rows."""
    extensions = frequent.groupBy("prefix").agg(
        collect_list("item").alias("extensions")
    )
    return (
        skew_join(occurrences, extensions.filter(size("extensions") > 1), ["prefix"])
        .withColumn("tail", sort_array(array_intersect("tail", "extensions")))
        .filter(size("tail") > 1)
        .groupBy("prefix", "tail")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_prefixes(occurrences: DataFrame) -> DataFrame:
    """Emit a row per tail item, appending it to the prefix and keeping later items as the tail."""
    return occurrences.select("*", posexplode("tail").alias("at", "item")).select(
        array_append("prefix", col("item")).alias("prefix"),
        F.slice("tail", col("at") + 2, size("tail")).alias("tail"),
        "baskets",
    )


def _build_occurrences_by_collect(basket_items: DataFrame) -> DataFrame:
    """Collect each basket and emit every item as a prefix, with the later items as its tail."""
    return _extend_prefixes(
        basket_items.groupBy("group")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .filter(size("tail") > 2)
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("baskets"))
    )


def _build_occurrences_by_join(
    basket_items: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Build prefix and tail rows by joining to frequent pairs, without collecting whole baskets."""
    prefixes = basket_items.select("group", array("item").alias("prefix"))
    return (
        skew_join(
            skew_join(prefixes, frequent_pairs, ["prefix"]),
            basket_items,
            ["group", "item"],
            "left_semi",
        )
        .groupBy("group", "prefix")
        .agg(collect_list("item").alias("tail"))
        .select("prefix", "tail", lit(1).alias("baskets"))
    )


def frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    long_basket_threshold: int = LONG_BASKET_ITEMS,
) -> DataFrame:
    """Return the itemsets of two or more items that occur in at least ``min_baskets`` groups.

    ``basket_items`` must have distinct ``group`` and ``item`` rows. Returns ``items``, sorted
    ascending, and the support count ``baskets``. A candidate is counted only if both itemsets it
    extends are frequent. Arrays hold at most ``long_basket_threshold`` items, or the items that
    form frequent pairs with a single item. The threshold does not affect the result.
    """
    min_support = lit(min_baskets)
    frequent = materialize(
        find_overlapping_pairs(
            basket_items, lambda *_: min_support, lambda _: min_support
        ).select(
            array("item_a").alias("prefix"),
            col("item_b").alias("item"),
            col("shared").alias("baskets"),
        )
    )
    itemset = array_append("prefix", col("item"))
    paired_items = frequent.select(explode(itemset).alias("item")).distinct()
    pruned_baskets = materialize(
        skew_join(basket_items, paired_items, ["item"], "left_semi")
    )
    long_basket_ids = (
        pruned_baskets.groupBy("group")
        .count()
        .filter(col("count") > long_basket_threshold)
    )
    short_baskets = skew_join(pruned_baskets, long_basket_ids, ["group"], "left_anti")
    long_baskets = skew_join(pruned_baskets, long_basket_ids, ["group"], "left_semi")
    occurrences = _build_occurrences_by_collect(short_baskets).union(
        _build_occurrences_by_join(long_baskets, frequent)
    )
    levels = [frequent]
    while frequent.count() > len(levels) + 1:
        occurrences = _extend_prefixes(
            materialize(_prune_infrequent_suffixes(occurrences, frequent))
        )
        frequent = materialize(
            occurrences.select("prefix", explode("tail").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_support)
        )
        levels.append(frequent)
    return reduce(DataFrame.union, levels).select(itemset.alias("items"), "baskets")
