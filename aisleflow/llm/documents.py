"""Helpers for building document keys, joining results to documents and sampling training data."""

from collections.abc import Callable, Mapping
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    length,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from aisleflow.llm.batches import encode_utf8
from aisleflow.operators.joins import skew_join

KEY_COLUMNS = ("id", "version")
NULL_ID_SENTINEL = (1 << 63) - 1


def build_key_columns() -> list[Column]:
    """Build the document join key for narrow tables: the id (nulls sort last) and a text hash.

    Duplicate rows share a key. The hash distinguishes different texts with the same or a null id.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), xxhash64("text").alias("version")]


def make_unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def with_key(documents: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the documents with temporary key columns, and a map of key to temporary names."""
    temp_names = {name: make_unique_column_name(name) for name in KEY_COLUMNS}
    return (
        documents.withColumns(dict(zip(temp_names.values(), build_key_columns()))),
        temp_names,
    )


def join_by_document_key(
    documents: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a table with one row per key. Its non-key columns replace any of the same name."""
    keyed_df, temp_names = with_key(documents)
    results_df = results_df.withColumnsRenamed(temp_names)
    join_keys = list(temp_names.values())
    value_cols = [name for name in results_df.columns if name not in join_keys]
    return skew_join(keyed_df.drop(*value_cols), results_df, join_keys, how).drop(
        *join_keys
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash the columns' values to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def count_rows_by_class(labelled_df: DataFrame, max_classes: int) -> dict:
    """Count rows per ``label``, in label order. Raise if there are over ``max_classes`` labels."""
    class_counts = (
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(max_classes + 1)
        .collect()
    )
    if len(class_counts) > max_classes:
        raise ValueError(f"The labels name more than {max_classes} classes")
    return dict(class_counts)


def collect_training_sample(
    labelled_df: DataFrame,
    max_rows: int,
    max_bytes: int,
    balance: Mapping | None = None,
) -> pa.Table:
    """Collect distinct ``text`` (as bytes) and ``label`` pairs in pseudo-random order.

    The sample fits within ``max_rows`` and ``max_bytes``; texts are never truncated. Pass the
    result of :func:`count_rows_by_class` as ``balance`` to sample classes evenly, as far as their
    sizes allow. Sampling depends only on content, so partitioning and duplicates don't affect it.
    """
    sort_key = uniform("text", "label")
    if balance:
        class_counts = create_map(
            *[lit(value) for pair in balance.items() for value in pair]
        )
        sort_key *= class_counts[col("label")]
    candidates_df = labelled_df.select(encode_utf8().alias("text"), "label").withColumn(
        "draw", sort_key
    )
    candidates_df = candidates_df.filter(length("text") <= max_bytes)
    top_rows = (
        candidates_df.select("draw", length("text"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    cumulative_bytes = accumulate(size for _, size in top_rows)
    cutoff = max(
        (
            row.draw
            for row, total in zip(top_rows, cumulative_bytes)
            if total <= max_bytes
        ),
        default=-1,
    )
    return (
        candidates_df.filter(col("draw") <= cutoff).distinct().toArrow().sort_by("draw")
    )
