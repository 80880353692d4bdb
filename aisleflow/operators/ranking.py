"""Per-key deduplication, top-N selection and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when

from aisleflow.operators.joins import skew_join

VALUES_PER_BLOCK = 65_536


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Other columns break ties, with nulls lowest.

    Using an aggregate lets Spark reduce a hot key's duplicates before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(struct(*order, *other_cols)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(df.columns)


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark also applies such a limit (up to 1,000 by default) before the shuffle, so a key's
    task receives at most ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute ``size``, ``mean`` and exact quantiles per key.

    Quantile q is the value at position ceil(q * size). ``value_col`` must hold integers. A
    histogram over blocks of values locates the block containing each target position. Only those
    blocks are sorted, which avoids a full sort of each group.
    """
    value_counts = (
        df.groupBy(*key, col(value_col).alias("_value"))
        .agg(count("*").alias("_rows"))
        .withColumn("_block", floor(col("_value") / VALUES_PER_BLOCK))
    )
    key_window = Window.partitionBy(*key)
    histogram = (
        value_counts.groupBy(*key, "_block")
        .agg(
            F.sum("_rows").alias("_held"),
            F.sum(col("_value").cast("double") * col("_rows")).alias("_total"),
        )
        .withColumn(
            "_before", F.sum("_held").over(key_window.orderBy("_block")) - col("_held")
        )
        .withColumn("size", F.sum("_held").over(key_window))
        .withColumn("mean", F.sum("_total").over(key_window) / col("size"))
    )

    def reaches_quantile(position: Column, quantile: Fraction) -> Column:
        return position * quantile.denominator >= col("size") * quantile.numerator

    rows_before = col("_before")
    contains_quantile = [
        reaches_quantile(rows_before + col("_held"), quantile)
        & ~reaches_quantile(rows_before, quantile)
        for quantile in quantiles.values()
    ]
    block_window = Window.partitionBy(*key, "_block").orderBy("_value")
    return (
        skew_join(
            value_counts,
            histogram.filter(reduce(or_, contains_quantile)),
            [*key, "_block"],
        )
        .withColumn("_position", rows_before + F.sum("_rows").over(block_window))
        .groupBy(*key, "size", "mean")
        .agg(
            *[
                F.min(
                    when(reaches_quantile(col("_position"), quantile), col("_value"))
                ).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )
