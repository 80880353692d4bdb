"""Lake maintenance jobs. Each is idempotent and safe to run concurrently with ingestion."""

from collections import Counter
from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from aisleflow.functions.clock import date_key
from aisleflow.functions.events import event_time
from aisleflow.operators.joins import skew_join
from aisleflow.schema import EVENT_FIELDS, LONG, TEXT, record
from aisleflow.session import run_in_parallel, create_small_dataframe
from aisleflow.sources.table import Table, partition_of, get_write_id
from aisleflow.streaming.revenue import aggregate_window_revenue

FILES_PER_TASK = 4

# A partition with at least this many rows to compact gets a dedicated job, which avoids a shuffle.
OWN_JOB_ROWS = 20_000

# Compaction skips folders whose files are, on average, at least this full.
MIN_FILL_RATIO = 0.75


def summarize_file_layout(files: DataFrame, *by: str) -> DataFrame:
    """Return the row count, stored bytes, file count and maximum rows per file for each group."""
    return files.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("file_bytes").alias("stored_bytes"),
        count("*").alias("file_count"),
        F.max("row_count").alias("max_file_rows"),
    )


def _find_folders_to_compact(table: Table) -> dict[str, int]:
    """Return row counts of folders that are empty, or poorly packed in a fragmented partition."""
    folders = table.folders()
    row_limit = table.max_file_rows
    row_count = col("row_count")
    file_count = col("file_count")
    max_file_rows = col("max_file_rows")
    window = Window.partitionBy("partition")
    is_fragmented = (F.max(max_file_rows).over(window) > row_limit) | (
        F.sum(file_count).over(window)
        >= 2 * F.ceil(F.sum(row_count).over(window) / row_limit)
    )
    is_well_packed = (
        (max_file_rows <= row_limit)
        & (row_count >= row_limit)
        & (row_count >= file_count * row_limit * MIN_FILL_RATIO)
    )
    layout = summarize_file_layout(table.files(folders), "write", "partition")
    rows_to_compact = {
        (row.write, row.partition): row.row_count if row.loose else None
        for row in layout.withColumn("loose", is_fragmented & ~is_well_packed).collect()
    }
    sizes = {
        name: rows_to_compact.get((get_write_id(name), partition_of(name)), 0)
        for name in folders
    }
    return {name: size for name, size in sizes.items() if size is not None}


def compact(table: Table) -> list[str | None]:
    """Compact partitions that have an oversized file or at least twice the files they need.

    Well-packed folders are skipped, so repeatedly compacting a growing partition rewrites most
    rows only once. The remaining rows are written in parallel, a few files per task. The old
    files stay current until the new ones are complete. Returns the partitions that were rewritten.
    """
    return prepare_compaction(table)()


def prepare_compaction(table: Table) -> Callable[[], list[str | None]]:
    """Stage the compacted files for :func:`compact` and return a commit callback."""
    folders_to_compact = _find_folders_to_compact(table)
    rows_by_partition = Counter()
    for folder, row_count in folders_to_compact.items():
        rows_by_partition[partition_of(folder)] += row_count
    rows_per_task = table.max_file_rows * FILES_PER_TASK

    def compact_large_partition(partition: str | None) -> list[str]:
        df = table.read(
            [
                folder
                for folder in folders_to_compact
                if partition_of(folder) == partition
            ]
        )
        return table.write(
            df.coalesce(ceil(rows_by_partition[partition] / rows_per_task)),
            arranged=True,
        )

    def compact_small_partitions(folders: list[str]) -> list[str]:
        partition_sizes = create_small_dataframe(
            table.spark, rows_by_partition.items(), record(_partition=TEXT, _rows=LONG)
        )
        num_buckets = F.ceil(col("_rows") / rows_per_task)
        df = table.read(folders).withColumn("_partition", table.partition())
        repartitioned = skew_join(df, partition_sizes, ["_partition"]).repartition(
            "_partition", pmod(xxhash64(*table.schema.names), num_buckets)
        )
        return [] if df.isEmpty() else table.write(repartitioned, arranged=True)

    jobs = [
        partial(compact_large_partition, partition)
        for partition, row_count in rows_by_partition.items()
        if row_count >= OWN_JOB_ROWS
    ]
    if small_partition_folders := [
        folder
        for folder in folders_to_compact
        if rows_by_partition[partition_of(folder)] < OWN_JOB_ROWS
    ]:
        jobs.append(partial(compact_small_partitions, small_partition_folders))
    staged_folders = [
        folder
        for job_folders in run_in_parallel(table.spark, *jobs)
        for folder in job_folders
    ]

    def commit() -> list[str | None]:
        if folders_to_compact:
            table.publish(staged_folders, retired=folders_to_compact)
        return sorted(rows_by_partition, key=str)

    return commit


def measure_storage_footprint(lake_table: Table) -> DataFrame:
    """Compare an event table's stored size with its size as JSON Lines, per date."""
    folders = lake_table.folders()
    json_line = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    json_sizes = (
        lake_table.read(folders)
        .groupBy("event_date")
        .agg(F.sum(octet_length(json_line) + 1).alias("json_bytes"))
    )
    files = lake_table.files(folders).withColumnRenamed("partition", "event_date")
    saving_ratio = (1 - col("stored_bytes") / col("json_bytes")).alias("saving")
    return skew_join(
        summarize_file_layout(files, "event_date"), json_sizes, ["event_date"]
    ).select(
        "event_date",
        "row_count",
        "file_count",
        "stored_bytes",
        "json_bytes",
        saving_ratio,
    )


def drop_replayed_windows(revenue: Table) -> None:
    """Deduplicate replayed revenue windows, keeping the highest total for each.

    Only date partitions that contain duplicates are rewritten.
    """
    folders = revenue.folders()
    key_cols = [name for name in revenue.schema.names if name != "total_revenue"]
    duplicates = (
        revenue.read(folders).groupBy(key_cols).count().filter(col("count") > 1)
    )
    affected_dates = {
        day for (day,) in duplicates.select("event_date").distinct().collect()
    }
    if stale_folders := [
        folder for folder in folders if partition_of(folder) in affected_dates
    ]:
        max_revenue = F.max("total_revenue").alias("total_revenue")
        revenue.replace(
            stale_folders,
            revenue.read(stale_folders).groupBy(key_cols).agg(max_revenue),
        )


def backfill_revenue(deliveries: DataFrame, revenue: Table) -> None:
    """Recompute revenue for each date in ``deliveries``, including late purchases and open windows.

    ``deliveries`` must contain the complete data for each date. Stop the stream first if it still
    has open windows on any of those dates, as it would append those windows again.
    """
    affected_dates = [
        day for (day,) in deliveries.select(date_key(event_time())).distinct().collect()
    ]
    revenue.overwrite_partitions(
        aggregate_window_revenue(deliveries), also=affected_dates
    )
