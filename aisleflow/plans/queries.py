"""Batch jobs that read a dataset folder and write lakes and warehouses to a new workspace."""

from collections.abc import Iterable
from dataclasses import fields
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import BooleanType

from aisleflow.functions.clock import timestamp_literal, week_start
from aisleflow.functions.events import event_time
from aisleflow.functions.money import amount, cents
from aisleflow.operators.joins import skew_join
from aisleflow.plans import dead_letters, maintenance, removal, rollback
from aisleflow.plans.continuous import refresh_during_ingest, refresh_with_retry
from aisleflow.plans.export import PlainExport
from aisleflow.plans.refresh import LAYER_BY_MODEL, refresh
from aisleflow.plans.replay import ReplayClock
from aisleflow.quality.checks import count_rows
from aisleflow.schema import EVENT_FIELDS, LONG, TEXT, TIME, record
from aisleflow.session import run_in_parallel, create_small_dataframe
from aisleflow.sources import intake
from aisleflow.sources.dataset import read_table
from aisleflow.sources.json_payloads import decode_objects, inspect_payloads
from aisleflow.sources.lake import Lake, to_clean_rows, to_dead_letter_rows, read_dates
from aisleflow.sources.scratch import materialize, new_workspace
from aisleflow.sources.table import Table
from aisleflow.sources.topic import read_file_topic, replay_in_parts
from aisleflow.streaming.ingest import start_ingest
from aisleflow.streaming.queries import FIRST_PAUSE, REPLAY_INTERVAL, SECOND_PAUSE
from aisleflow.streaming.runner import StreamRun, await_all
from aisleflow.warehouse import facts
from aisleflow.warehouse.dimensions import SNAPSHOT_PERIOD
from aisleflow.warehouse.inputs import (
    EXPORTS,
    deliveries,
    filled_lake,
    create_empty_lake,
    create_empty_warehouse,
    restored_warehouse,
)
from aisleflow.warehouse.queries import RUN_TIME
from aisleflow.warehouse.staging import ACTION_FIELDS, stage_events_low_shuffle
from aisleflow.warehouse.tables import TABLE_KEYS, Warehouse

# About 1 MB of events.
COMPACTED_FILE_ROWS = 5_000

RETENTION_RUNS = (RUN_TIME, datetime(2027, 4, 7))


def _inspected_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    return inspect_payloads(read_table(spark, dataset, "producer_payloads"))


def _prepare_lake_and_warehouse(
    spark: SparkSession, dataset: str
) -> list[Lake | Warehouse]:
    return run_in_parallel(
        spark,
        partial(filled_lake, spark, dataset),
        partial(restored_warehouse, spark, dataset, *EXPORTS),
    )


def _read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in warehouse.models().items()}


def _union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_partial_lake(spark: SparkSession, dataset: str) -> tuple[Lake, DataFrame]:
    """Return a lake with the revenue archive and early deliveries, and the remaining clean rows."""
    lake = create_empty_lake(spark)
    deliveries_df = deliveries(spark, dataset)
    is_before_cutoff = col("arrived_at") < timestamp_literal(SECOND_PAUSE)
    lake.clean.load(to_clean_rows(deliveries_df.filter(is_before_cutoff)))
    lake.revenue.append(read_table(spark, dataset, "revenue_archive"))
    return lake, to_clean_rows(deliveries_df.filter(~is_before_cutoff))


def _refresh_from_payloads(spark: SparkSession, dataset: str) -> Warehouse:
    lake = create_empty_lake(spark)
    warehouse, *_ = run_in_parallel(
        spark,
        partial(restored_warehouse, spark, dataset, *EXPORTS),
        partial(intake.store_payloads, lake, _inspected_payloads(spark, dataset)),
        partial(lake.revenue.append, read_table(spark, dataset, "revenue_archive")),
    )
    refresh(lake, warehouse, RUN_TIME)
    return warehouse


def decode_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each payload that is a single JSON object into typed event columns."""
    payloads_df = read_table(spark, dataset, "producer_payloads")
    return decode_objects(payloads_df).select("payload_id", *EVENT_FIELDS)


def quarantine_payloads(spark: SparkSession, dataset: str) -> DataFrame:
    """Store the payloads that match the event schema and return the quarantined ones."""
    lake = create_empty_lake(spark)
    intake.store_payloads(lake, _inspected_payloads(spark, dataset))
    return lake.rejected_payloads.read()


def refresh_first_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Refresh an empty warehouse and count the rows, failed checks and warnings per table."""
    report = refresh(
        filled_lake(spark, dataset), create_empty_warehouse(spark), RUN_TIME
    )
    rows = [
        (name, layer, report.refreshed(name), report.row_counts.get(name, 0))
        + (report.count_checks(name, "fail"), report.count_checks(name, "warn"))
        for name, layer in LAYER_BY_MODEL.items()
    ]
    schema = record(
        table_name=TEXT,
        layer=TEXT,
        refreshed=BooleanType(),
        **dict.fromkeys(["row_count", "failed_checks", "warned_checks"], LONG),
    )
    return create_small_dataframe(spark, rows, schema)


def refresh_incremental(spark: SparkSession, dataset: str) -> DataFrame:
    """Refresh a populated warehouse and count the rows added and changed per table."""
    lake, warehouse = _prepare_lake_and_warehouse(spark, dataset)
    counts_before = count_rows(_read_models(warehouse))
    report = refresh(lake, warehouse, RUN_TIME)
    counts_after = counts_before | report.row_counts
    rows = [
        (
            name,
            report.refreshed(name),
            counts_before[name],
            counts_after[name] - counts_before[name],
        )
        + (
            report.rows_changed.get(name, 0),
            counts_after[name],
            report.count_checks(name, "fail"),
        )
        for name in warehouse.models()
    ]
    count_columns = [
        "rows_before",
        "rows_added",
        "rows_changed",
        "rows_after",
        "failed_checks",
    ]
    schema = record(
        table_name=TEXT, refreshed=BooleanType(), **dict.fromkeys(count_columns, LONG)
    )
    return create_small_dataframe(spark, rows, schema)


def refresh_with_lookback(spark: SparkSession, dataset: str) -> DataFrame:
    """Refresh twice, staging only new lake rows the second time, and return SCD and fact rows."""
    lake, remaining_df = _build_partial_lake(spark, dataset)
    warehouse = restored_warehouse(spark, dataset, *EXPORTS)
    refresh(lake, warehouse, RUN_TIME)
    lake.clean.load(remaining_df)
    refresh(lake, warehouse, RUN_TIME + SNAPSHOT_PERIOD)
    combined_df = _union_tables(
        rollback.with_row_identifiers(warehouse.models()[name].read(), name)
        for name in TABLE_KEYS
    )
    value_columns = [
        "valid_to",
        "session_id",
        "client_id",
        "utm_source",
        "category",
        "price",
    ]
    return combined_df.select(
        "table_name", "key_value", "row_time", *value_columns, "cart_total"
    )


def refresh_stops_on_error(spark: SparkSession, dataset: str) -> DataFrame:
    """Load raw payloads into a populated warehouse and report all checks, including skipped ones."""
    return _refresh_from_payloads(spark, dataset).check_results.read().drop("run_time")


def rollback_failed_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Roll back a refresh from raw payloads and return the affected SCD versions and facts."""
    warehouse = _refresh_from_payloads(spark, dataset)
    pre_rollback_folders = rollback.get_current_folders(warehouse)
    rollback.roll_back(warehouse, RUN_TIME)
    rolled_back_df = _union_tables(
        rollback.find_rolled_back_rows(warehouse, name, pre_rollback_folders[name])
        for name in TABLE_KEYS
    )
    return rolled_back_df.select(
        "table_name", "key_value", "row_time", "action", "client_id", "price"
    )


def quality_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Build every layer with quality gates disabled and report all checks with their severity."""
    warehouse = create_empty_warehouse(spark)
    refresh(filled_lake(spark, dataset), warehouse, RUN_TIME, gated=False)
    return warehouse.check_results.read().drop("run_time", "layer")


class _FailOnceTable(Table):
    """A fault-injection table whose first write fails just before it is committed."""

    def __init__(self, table: Table):
        super().__init__(*[getattr(table, field.name) for field in fields(table)])
        self.interrupted = False

    def publish(self, *args, **kwargs) -> None:
        if not self.interrupted:
            self.interrupted = True
            raise InterruptedError(f"Recovery drill: {self.path} was not published")
        super().publish(*args, **kwargs)


def refresh_retry_after_crash(spark: SparkSession, dataset: str) -> DataFrame:
    """Simulate a crash between fact table commits, retry the refresh and return the funnel."""
    lake, warehouse = _prepare_lake_and_warehouse(spark, dataset)
    warehouse.fact_purchases = _FailOnceTable(warehouse.fact_purchases)
    refresh_with_retry(lake, warehouse, RUN_TIME, pause=timedelta(0))
    return warehouse.funnel.read()


def stream_to_funnel_two_cycles(spark: SparkSession, dataset: str) -> DataFrame:
    """Run two ingest and refresh cycles on the same checkpoints and return the funnel mart."""
    topic = new_workspace(spark, "topic")
    lake = create_empty_lake(spark)
    warehouse = create_empty_warehouse(spark)
    run = StreamRun(new_workspace(spark, "checkpoints"))
    run_times = [SECOND_PAUSE, RUN_TIME]
    for part_index in replay_in_parts(
        deliveries(spark, dataset), topic, run_times[:-1]
    ):
        await_all(*start_ingest(read_file_topic(spark, topic), lake, run))
        refresh(lake, warehouse, run_times[part_index])
    return warehouse.funnel.read()


def ingest_with_scheduled_refresh(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the topic through the live pipeline and report each refresh run during ingestion.

    The half-hourly scheduler uses the simulated replay clock. Ingestion runs continuously and
    receives the next part of the recorded deliveries while a refresh is in progress.
    """
    topic = new_workspace(spark, "topic")
    lake = create_empty_lake(spark)
    warehouse = create_empty_warehouse(spark)
    deliveries_df = deliveries(spark, dataset)
    deliveries_df.filter(lit(False)).write.parquet(topic)
    run = StreamRun(new_workspace(spark, "checkpoints"), REPLAY_INTERVAL)
    ingest_queries = start_ingest(read_file_topic(spark, topic), lake, run)
    run_times = [SECOND_PAUSE, SECOND_PAUSE + SNAPSHOT_PERIOD, RUN_TIME]
    rows = []
    with ReplayClock(
        deliveries_df, topic, run_times, ingest_queries, warehouse.newest_copies
    ) as clock:
        for report in refresh_during_ingest(ingest_queries, lake, warehouse, clock):
            row_counts = count_rows(_read_models(warehouse)) | {
                "stg_events": report.row_counts["stg_events"]
            }
            rows += [
                (report.run_time, report.failed, name, count)
                for name, count in row_counts.items()
            ]
    schema = record(
        run_time=TIME, refresh_failed=BooleanType(), table_name=TEXT, row_count=LONG
    )
    return create_small_dataframe(spark, rows, schema)


def backfill_minute_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Recompute the revenue lake in batch, including late purchases and open minute windows."""
    revenue_table = create_empty_lake(spark).revenue
    maintenance.backfill_revenue(deliveries(spark, dataset), revenue_table)
    return revenue_table.read()


def scan_lake_dates(
    spark: SparkSession,
    dataset: str,
    start_date: date = date(2025, 3, 17),
    end_date: date = date(2025, 3, 24),
) -> DataFrame:
    """Count deliveries, events and sessions per date and action, using date partition pruning."""
    clean_table = create_empty_lake(spark).clean
    clean_table.load(to_clean_rows(deliveries(spark, dataset)))
    return (
        read_dates(clean_table, start_date, end_date)
        .groupBy(col("event_date").cast("date").alias("event_date"), "event_name")
        .agg(
            F.count("*").alias("deliveries"),
            count_distinct("event_id").alias("events"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def compact_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Load the clean lake in weekly batches, compact it and report file statistics per date."""
    clean_table = Lake(spark, new_workspace(spark, "lake"), COMPACTED_FILE_ROWS).clean
    deliveries_df = deliveries(spark, dataset).withColumn(
        "week", week_start(col("arrived_at"))
    )
    weeks = [week for (week,) in deliveries_df.select("week").distinct().collect()]
    batches = [
        to_clean_rows(deliveries_df.filter(col("week") == week)) for week in weeks
    ]
    run_in_parallel(spark, *[partial(clean_table.load, batch) for batch in batches])
    maintenance.compact(clean_table)
    event_counts_df = (
        clean_table.read()
        .groupBy("event_date")
        .agg(count_distinct("event_id").alias("events"))
    )
    layout_df = maintenance.summarize_file_layout(clean_table.files(), "partition")
    return event_counts_df.join(
        layout_df, col("event_date") == col("partition")
    ).select(
        col("event_date").cast("date"),
        "row_count",
        "events",
        "file_count",
        "max_file_rows",
    )


def measure_lake_storage(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the clean lake's size in bytes per date and the savings compared with JSON."""
    clean_table = create_empty_lake(spark).clean
    clean_table.load(to_clean_rows(deliveries(spark, dataset)))
    return maintenance.measure_storage_footprint(clean_table)


def dedupe_revenue_lake(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove the duplicate windows written by a replay and return the revenue lake."""
    revenue_table = create_empty_lake(spark).revenue
    revenue_table.append(read_table(spark, dataset, "revenue_archive"))
    maintenance.drop_replayed_windows(revenue_table)
    return revenue_table.read()


def replay_dead_letters(spark: SparkSession, dataset: str) -> DataFrame:
    """Repair dead letters using the preceding event in their session and return the outcomes."""
    lake = create_empty_lake(spark)
    intake.store_deliveries(lake, deliveries(spark, dataset))
    outcomes_df = dead_letters.replay_dead_letters(lake)
    return outcomes_df.select(
        "log_offset", "event_id", "user_id", "cart_total", "outcome"
    )


def maintain_lake_during_ingest(spark: SparkSession, dataset: str) -> DataFrame:
    """Compact and repair the clean lake while ingestion commits to it, and return daily totals."""
    topic = new_workspace(spark, "topic")
    root = new_workspace(spark, "lake")
    lake = Lake(spark, root)
    run = StreamRun(new_workspace(spark, "checkpoints"))
    parts = replay_in_parts(
        deliveries(spark, dataset), topic, [FIRST_PAUSE, SECOND_PAUSE]
    )

    def ingest_next_part() -> None:
        next(parts)
        await_all(*start_ingest(read_file_topic(spark, topic), lake, run))

    ingest_next_part()
    ingest_next_part()
    pending_commits = run_in_parallel(
        spark,
        partial(maintenance.prepare_compaction, Lake(spark, root).clean),
        partial(dead_letters.prepare_replay, Lake(spark, root)),
    )
    ingest_next_part()
    run_in_parallel(spark, *pending_commits)
    by_date = lake.clean.read().groupBy(
        col("event_date").cast("date").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("row_count"),
        count_distinct("event_id").alias("events"),
        amount(F.sum(cents("cart_total"))).alias("amount"),
    )


def export_plain_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """Export lake and fact tables as plain date partitions, update, re-export and count rows."""
    lake, remaining_df = _build_partial_lake(spark, dataset)
    fact_table = restored_warehouse(spark, dataset, "fact_events").fact_events
    tables = {"clean": lake.clean, "revenue": lake.revenue, "fact_events": fact_table}
    time_columns = {
        "clean": "ts",
        "revenue": "window_start",
        "fact_events": "event_time",
    }
    root = new_workspace(spark, "export")
    exports = {
        name: PlainExport(table, f"{root}/{name}") for name, table in tables.items()
    }
    run_in_parallel(spark, *[export.update for export in exports.values()])
    lake.clean.load(remaining_df)
    maintenance.compact(lake.clean)
    staged_df = stage_events_low_shuffle(lake.clean.read(), ACTION_FIELDS)
    facts.reconcile_facts(fact_table, facts.event_facts(staged_df), arranged=True)
    run_in_parallel(spark, *[export.update for export in exports.values()])
    exported_df = _union_tables(
        export.read().withColumns(
            {"table_name": lit(name), "time": col(time_columns[name])}
        )
        for name, export in exports.items()
    )
    return exported_df.groupBy("table_name", "event_date").agg(
        F.count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        F.max("time").alias("newest_time"),
    )


def erase_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply erasure requests to the lake and warehouse and report row counts per table and date."""
    lake, warehouse = _prepare_lake_and_warehouse(spark, dataset)
    lake.dead_letters.append(to_dead_letter_rows(deliveries(spark, dataset)))
    table_specs = {
        "clean": (lake.clean, event_time()),
        "dead_letter": (lake.dead_letters, event_time()),
        "revenue": (lake.revenue, col("window_start")),
        "dim_user": (warehouse.dim_user, col("valid_from")),
        "fact_events": (warehouse.fact_events, col("event_time")),
        "fact_purchases": (warehouse.fact_purchases, col("event_time")),
    }
    group_keys = ["table_name", "row_date"]

    def aggregate_tables(*aggregates: Column) -> DataFrame:
        combined_df = _union_tables(
            table.read()
            .select(lit(name), time_column.cast("date"), "user_id")
            .toDF(*group_keys, "user_id")
            for name, (table, time_column) in table_specs.items()
        )
        return combined_df.groupBy(group_keys).agg(*aggregates)

    before_df = materialize(aggregate_tables(F.count("*").alias("rows_before")))
    requests_df = read_table(spark, dataset, "erasure_requests")
    removal.erase(lake, warehouse, removal.get_users_to_erase(requests_df, RUN_TIME))
    user_count = count_distinct("user_id").alias("users_after")
    after_df = aggregate_tables(F.count("*").alias("rows_after"), user_count)
    erased_count = (col("rows_before") - col("rows_after")).alias("rows_erased")
    comparison_df = skew_join(before_df, after_df, group_keys, "left").fillna(0)
    return comparison_df.select(
        *group_keys, "rows_before", erased_count, "rows_after", "users_after"
    )


def apply_lake_retention(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply retention now and two years later, and count total and remaining rows per tier."""
    lake = filled_lake(spark, dataset)
    lake.dead_letters.append(to_dead_letter_rows(deliveries(spark, dataset)))
    reports = {
        run_time.date(): removal.apply_retention(lake, run_time)
        for run_time in RETENTION_RUNS
    }
    return _union_tables(
        df.select(lit(run_date).alias("run_date"), "*")
        for run_date, df in reports.items()
    )
