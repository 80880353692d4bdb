"""Upserts by key. The key must be unique and non-null in both the source and the target."""

from pyspark.sql import DataFrame

from aisleflow.operators.sieve import Sieve
from aisleflow.session import cached
from aisleflow.sources.table import Table


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return all ``source`` rows plus the ``target`` rows whose key is not in ``source``."""
    return (
        target.join(source.select(key), key, "left_anti")
        .unionByName(source)
        .select(target.columns)
    )


def locate_matching_keys(
    table: Table, source: DataFrame, bloom_filter: Sieve
) -> dict[str, int]:
    """Locate matching rows like :meth:`Table.locate`, but for a large set of keys.

    ``bloom_filter`` must contain every key that is present on both sides.
    """
    candidate_keys = bloom_filter.caught(source).select(bloom_filter.key)
    return table.holding(
        lambda target: bloom_filter.caught(target).join(
            candidate_keys, bloom_filter.key, "left_semi"
        )
    )


def upsert(table: Table, source: DataFrame, key: str, arranged: bool = False) -> int:
    """Replace the table's rows that match ``source`` on ``key``, and insert the new ones.

    A scan of the existing keys finds the folders with rows to replace. Only those are rewritten,
    and new rows are appended in the same commit, so a row that moves to another partition leaves
    no stale copy. Only keys that may be on both sides are joined, and rows that are already
    ``arranged`` by partition are written without a shuffle. ``source`` is evaluated once: it is
    written first, and its keys are read back from the unpublished files.

    Returns the number of rows replaced.
    """
    staged_folders = table.write(source, arranged)
    if not staged_folders or not table.folders():
        table.publish(staged_folders)
        return 0
    incoming = table.read(staged_folders)
    bloom_filter = Sieve.of_repeats(key, table.read(), incoming)
    with cached(bloom_filter.words), cached(
        bloom_filter.caught(incoming).select(key)
    ) as candidate_keys:
        if matches_by_folder := locate_matching_keys(
            table, candidate_keys, bloom_filter
        ):
            target = table.read(matches_by_folder)
            false_positives = table.arrange(
                bloom_filter.caught(target).join(candidate_keys, key, "left_anti")
            )
            staged_folders += table.write(
                bloom_filter.passed(target).unionByName(false_positives), arranged
            )
    table.publish(staged_folders, retired=matches_by_folder)
    return sum(matches_by_folder.values())
