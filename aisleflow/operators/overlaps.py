"""Exact set-overlap join that avoids enumerating all item pairs in large groups.

This is a prefix-filter join (Chaudhuri, Ganti and Kaushik, 2006). An item that must share ``t``
groups with a match can skip its ``t - 1`` largest groups and still co-occur with every match in
another group. A crawler session that covers the whole catalogue therefore generates no candidates;
it is only used to verify pairs found elsewhere.

The smaller item of a pair needs at least the overlap that two items of its own size would, so it
can skip more groups in that role (Xiao et al., 2008). A large group thus generates candidates only
for items whose large groups alone could meet the threshold for a match of the same size.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize

# Groups up to this size are self-joined directly. Larger groups are prefix-filtered, then split
# into tiles of about this size.
TILE_ITEMS = 32

_ROLES = ("smaller", "larger")


def _with_cutoffs(
    memberships: DataFrame, thresholds: Mapping[str, Column]
) -> DataFrame:
    """Add the group size and a struct per role: cutoff, item, size and skipped group count."""
    item_sizes = memberships.groupBy("item").agg(count("*").alias("size"))
    group_sizes = memberships.groupBy("group").agg(count("*").alias("group_size"))
    with_sizes = skew_join(memberships, group_sizes.filter("group_size > 1"), ["group"])
    eligible_items = item_sizes.filter(col("size") >= thresholds["larger"])
    with_sizes = materialize(skew_join(with_sizes, eligible_items, ["item"]))
    largest_first = Window.partitionBy("item").orderBy(desc("group_size"))
    cutoff = struct(col("group_size").alias("cutoff"), "sat_out")
    cutoffs = (
        with_sizes.filter(col("group_size") > TILE_ITEMS)
        .groupBy("item", "size", "group_size")
        .count()
        .withColumn("sat_out", F.sum("count").over(largest_first))
        .groupBy("item")
        .agg(
            *[
                F.min(when(col("sat_out") < thresholds[role], cutoff)).alias(role)
                for role in thresholds
            ]
        )
    )

    def build_entry(role: str) -> Column:
        return struct(
            coalesce(f"{role}.cutoff", lit(2**63 - 1)).alias("cutoff"),
            "item",
            "size",
            coalesce(f"{role}.sat_out", lit(0)).alias("sat_out"),
        ).alias(role)

    entries = skew_join(with_sizes, cutoffs, ["item"], "left")
    return materialize(
        entries.select("group", "group_size", *map(build_entry, thresholds))
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return one row per group and candidate pair; ``low`` is the entry with the lower cutoff."""
    in_prefix = {role: col("group_size") < col(f"{role}.cutoff") for role in _ROLES}
    tile_counts = [
        ceil(count_if(in_prefix[role]) / TILE_ITEMS).alias(f"{role}_tiles")
        for role in _ROLES
    ]
    large_groups = (
        entries.filter(col("group_size") > TILE_ITEMS)
        .groupBy("group")
        .agg(*tile_counts)
    )
    tiled = skew_join(entries, large_groups, ["group"], "left").fillna(1)

    def build_join_side(role: str, other_role: str) -> DataFrame:
        tile = pmod(xxhash64(f"{role}.item"), col(f"{role}_tiles"))
        other_tiles = explode(sequence(lit(0), col(f"{other_role}_tiles") - 1))
        prefix_entries = tiled.filter(
            in_prefix[role] & (col(f"{other_role}_tiles") > 0)
        )
        return prefix_entries.select(
            "group",
            role,
            tile.alias(f"{role}_tile"),
            other_tiles.alias(f"{other_role}_tile"),
        )

    smaller, larger = (struct(f"{role}.size", f"{role}.item") for role in _ROLES)
    return (
        build_join_side("smaller", "larger")
        .join(
            build_join_side("larger", "smaller"),
            ["group", "smaller_tile", "larger_tile"],
        )
        .filter(smaller < larger)
        .select(least(*_ROLES).alias("low"), greatest(*_ROLES).alias("high"))
    )


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap: Callable[[Column, Column], Column],
    min_item_overlap: Callable[[Column], Column],
) -> DataFrame:
    """Find the pairs of items that share at least ``min_overlap(size_a, size_b)`` groups.

    ``memberships`` has distinct rows of ``group`` and ``item``, and is read several times. An
    item's size is its number of groups. ``min_overlap`` must be symmetric and non-decreasing in
    both sizes. ``min_item_overlap(size)`` is a lower bound on an item's overlap with any match.

    Returns ``item_a`` (the lesser), ``item_b``, ``size_a``, ``size_b`` and ``shared``.
    """
    size = col("size")
    lower_bound = min_item_overlap(size)
    thresholds = {
        "smaller": greatest(lower_bound, min_overlap(size, size)),
        "larger": lower_bound,
    }
    entries = _with_cutoffs(memberships, thresholds)
    pair_threshold = min_overlap(col("low.size"), col("high.size"))
    candidates = (
        _generate_candidate_pairs(entries)
        .filter(least("low.size", "high.size") >= pair_threshold)
        .groupBy("low", "high")
        .agg(count("*").alias("met"))
        .filter(col("met") + col("low.sat_out") >= pair_threshold)
    )
    # Any shared group not counted during candidate generation was skipped by the low entry.
    large_group_entries = entries.filter(col("group_size") > TILE_ITEMS).withColumn(
        "entry", explode(array_distinct(array(*_ROLES)))
    )
    skipped_groups = large_group_entries.filter(
        "group_size >= entry.cutoff"
    ).selectExpr("entry AS low", "group")
    membership_lookup = large_group_entries.selectExpr(
        "entry AS high", "group", "1 AS hit"
    )
    joined = skew_join(candidates, skipped_groups, ["low"], "left")
    joined = skew_join(joined, membership_lookup, ["high", "group"], "left")
    sides = [struct(f"{side}.item", f"{side}.size") for side in ("low", "high")]
    first = least(*sides)
    second = greatest(*sides)
    return (
        joined.groupBy("low", "high")
        .agg((F.max("met") + count("hit")).alias("shared"))
        .filter(col("shared") >= pair_threshold)
        .select(
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            first["size"].alias("size_a"),
            second["size"].alias("size_b"),
            "shared",
        )
    )
