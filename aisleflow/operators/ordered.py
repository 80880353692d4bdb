"""Skew-resistant ordered window functions that split each key across tasks.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators partition by key
and *block* instead, and exchange only per-block summaries. ``block`` is any non-null expression
that is non-decreasing in the sort order, such as a time bucket. The results match a plain window
for any choice of blocks, provided that ``order`` has no ties within a key. If the data could be
skewed towards one bucket, omit ``block`` to use :func:`with_range_blocks`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from aisleflow.sources.files import HIGH_COMPRESSION_CODEC
from aisleflow.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum, which is 0 before the first value."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0)))


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls.

    For a struct that starts with the ordering columns, this gives the latest value.
    """
    return RunningAggregate(value, F.max, greatest)


def with_range_blocks(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_block``, the partition ID after range partitioning by key and order.

    Sampling balances the ranges, splitting even a burst within one millisecond. The rows are
    materialized so that every reader and retried task sees the same ranges; pass only the columns
    that are needed.
    """
    partitioned = rows.repartitionByRange(*key, *order)
    return materialize(
        partitioned.withColumn("_block", spark_partition_id()),
        compression=HIGH_COMPRESSION_CODEC,
    )


def _assign_blocks(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], block: Column | None
) -> DataFrame:
    return (
        with_range_blocks(rows, key, order)
        if block is None
        else rows.withColumn("_block", block)
    )


def with_running(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    include_current: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, optionally excluding the current row.

    Each block is aggregated once. The totals of preceding blocks are joined back and merged with
    a window aggregate within the block. The join and the window share one shuffle of the rows.
    """
    with_blocks = _assign_blocks(rows, key, order, block)
    with_blocks = with_blocks.withColumn("_part", struct(*key, "_block")).drop("_block")
    preceding_blocks_window = (
        Window.partitionBy(*[f"_part.{name}" for name in key])
        .orderBy("_part._block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    prefix_totals = (
        with_blocks.groupBy("_part")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in prefix_aggs.items()]
        )
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(preceding_blocks_window)
                for name, agg in prefix_aggs.items()
            }
        )
        .dropna(how="all", subset=list(prefix_aggs))
    )
    block_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    result_cols = {
        name: merge(col(f"_carried_{name}"), aggregate(value).over(block_window))
        for name, (value, aggregate, merge) in aggregates.items()
    }
    return (
        with_blocks.join(prefix_totals, "_part", "left")
        .withColumns(result_cols)
        .drop("_part", *prefix_aggs)
    )


def _get_boundary_rows(partitioned: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Return copies of the rows just before and after each :func:`with_range_blocks` block."""
    row = struct(*partitioned.drop("_block").columns)
    sort_key = struct(*sort_cols)
    boundaries = partitioned.groupBy("_block").agg(
        min_by(row, sort_key).alias("first"), max_by(row, sort_key).alias("last")
    )
    window = Window.orderBy("_block")
    adjacent_rows = array(lag("last").over(window), lead("first").over(window)).alias(
        "beside"
    )
    return boundaries.select("_block", adjacent_rows).select(
        "_block", inline(array_compact("beside"))
    )


def with_neighbours(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    *columns: str,
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``columns`` per key.

    They are null only on the key's first and last row, respectively. One window computes lag and
    lead within each block. Sampled ranges are padded with their two adjacent rows, so that window
    is sufficient. With an explicit ``block``, a second window groups only the first and last rows
    of a key's blocks, while interior rows stay partitioned by block.
    """
    value = struct(*columns)
    block_window = Window.partitionBy(*key, "_block").orderBy(*order)
    neighbour_cols = {
        "previous": lag(value).over(block_window),
        "following": lead(value).over(block_window),
    }
    if block is None:
        partitioned = with_range_blocks(rows, key, order)
        projected = partitioned.select(
            *dict.fromkeys([*key, *order, *columns, "_block"])
        )
        boundary_rows = _get_boundary_rows(projected, [*key, *order]).withColumn(
            "_borrowed", lit(True)
        )
        padded = partitioned.unionByName(
            boundary_rows, allowMissingColumns=True
        ).withColumns(neighbour_cols)
        return padded.filter(col("_borrowed").isNull()).drop("_block", "_borrowed")
    windowed = rows.withColumn("_block", block).withColumns(neighbour_cols)
    is_interior = col("previous").isNotNull() & col("following").isNotNull()
    boundary_window = Window.partitionBy(
        *key, when(is_interior, col("_block"))
    ).orderBy(*order)
    return windowed.withColumns(
        {
            "previous": coalesce("previous", lag(value).over(boundary_window)),
            "following": coalesce("following", lead(value).over(boundary_window)),
        }
    ).drop("_block")
