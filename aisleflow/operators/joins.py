"""Joins that handle skewed keys.

No broadcast hints are used. Spark broadcasts a side only if its size is below the session's
threshold; otherwise it shuffles both sides and splits skewed partitions at runtime.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    timestamp_diff,
    when,
)

from aisleflow.functions.clock import (
    DAY,
    EPOCH,
    timestamp_literal,
    duration_millis,
    period_start,
)

# Cell widths, in buckets, of the time grids used to index versions.
CELL_BUCKETS = (2, 64)


def skew_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions AQE can always split.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join fails that condition when ``lookup``
    is aggregated by the join keys, or when such an aggregation follows. A null-safe join is
    partitioned by its own derived expressions, so it always qualifies.
    """
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _cell(time_column: str, width: timedelta | None) -> Column:
    """Return a timestamp's epoch-aligned grid cell, or a catch-all cell if ``width`` is None."""
    if width is None:
        return array().cast("array<long>")
    micros = timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), time_column)
    width_micros = 1000 * duration_millis(width)
    return array(lit(width_micros), micros - pmod(micros, lit(width_micros)))


def find_candidate_versions(
    history: DataFrame,
    buckets: DataFrame,
    join_key: str,
    start_column: str,
    bucket_width: timedelta,
) -> DataFrame:
    """Join each key's time buckets to all overlapping versions, with few false positives.

    Each version is indexed under the one or two cells it overlaps in the finest grid whose cells
    are longer than its validity interval. Each bucket probes its own cell in every grid.
    """
    widths = [bucket_width * count for count in CELL_BUCKETS]
    bounds = ("valid_from", "valid_to")
    duration = timestamp_diff("MILLISECOND", *bounds)
    cells_by_grid = [
        when(
            duration < duration_millis(width),
            array(*[_cell(bound, width) for bound in bounds]),
        )
        for width in widths
    ]
    version_cells = array_distinct(
        coalesce(*cells_by_grid, array(_cell("valid_from", None)))
    )
    probe_cells = array(*[_cell(start_column, width) for width in (*widths, None)])
    indexed_history = history.withColumn("_cell", explode(version_cells))
    probes = buckets.withColumn("_cell", explode(probe_cells))
    return skew_join(indexed_history, probes, [join_key, "_cell"]).drop("_cell")


def with_version_at(
    df: DataFrame,
    history: DataFrame,
    join_key: str,
    time_column: str,
    columns: Sequence[str],
    bucket_width: timedelta = DAY,
) -> DataFrame:
    """Add ``version``, the history ``columns`` valid at each row's time (point-in-time join).

    A version is valid from ``valid_from`` until ``valid_to`` (exclusive), or indefinitely if that
    is null. If versions overlap, the latest ``valid_from`` is used; if none match, ``version`` is
    null.

    Rows are never joined to their key's full history. Versions are first reduced per time bucket
    to the latest one that spans the bucket and those that start or end within it. Versions start
    and end only when a snapshot runs, so the schedule (48 runs per day) bounds that list regardless
    of key skew. Use a smaller ``bucket_width`` for a denser history.
    """
    bucketed = df.withColumn("_start", period_start(col(time_column), bucket_width))
    start = col("_start")
    end = col("_start") + lit(bucket_width)
    overlaps = (col("valid_from") < end) & coalesce(col("valid_to") > start, lit(True))
    buckets = bucketed.select(join_key, "_start").dropna().distinct()
    candidates = (
        find_candidate_versions(history, buckets, join_key, "_start", bucket_width)
        .filter(overlaps)
        .groupBy(
            join_key, "_start", greatest("valid_from", start), least("valid_to", end)
        )
        .agg(F.max(struct("valid_from", "valid_to", *columns)).alias("_version"))
        .groupBy(join_key, "_start")
        .agg(collect_list("_version").alias("_versions"))
    )
    event_time = col(time_column)
    valid_versions = F.filter(
        "_versions",
        lambda version: (version["valid_from"] <= event_time)
        & coalesce(version["valid_to"] > event_time, lit(True)),
    )
    return (
        skew_join(bucketed, candidates, [join_key, "_start"], "left")
        .withColumn("version", array_max(valid_versions))
        .drop("_start", "_versions")
    )
