"""Command-line interface: ``python -m aisleflow <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from aisleflow import schema
from aisleflow.catalog import get_all_queries
from aisleflow.functions.clock import as_utc
from aisleflow.plans import dead_letters, maintenance, removal
from aisleflow.plans.continuous import refresh_during_ingest, refresh_with_retry
from aisleflow.plans.export import PlainExport
from aisleflow.plans.quarantine import replay_frames
from aisleflow.plans.refresh import RefreshReport, publish_models
from aisleflow.plans.rollback import roll_back
from aisleflow.session import build_session
from aisleflow.sources.avro_frames import read_registry
from aisleflow.sources.lake import Lake, read_dates
from aisleflow.sources.table import MAX_FILE_ROWS, Table
from aisleflow.sources.topic import read_file_topic, read_kafka_topic
from aisleflow.streaming import ingest
from aisleflow.streaming.runner import CHECKPOINT_INTERVAL, StreamRun, await_all
from aisleflow.warehouse import dimensions, facts
from aisleflow.warehouse.inputs import EXPORTS, restore
from aisleflow.warehouse.staging import stage_events, stage_events_low_shuffle
from aisleflow.warehouse.tables import Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]


def _open_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(spark, options.lake, options.max_file_rows)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _resolve_run_time(options: Options) -> datetime:
    return as_utc(options.run_time or datetime.now(UTC))


def _print_report(report: RefreshReport) -> None:
    print(f"Refresh of {report.run_time}: {'failed' if report.failed else 'succeeded'}")
    for table, row_count in report.row_counts.items():
        print(
            f"  {table}: {row_count} rows, {report.rows_changed.get(table, 0)} changed"
        )
    for result in report.results:
        if result.failures:
            check = result.check
            print(
                f"  {result.status}: {check.table}.{check.column} {check.name} {result.failures}"
            )


def _compact_tables(tables: Sequence[Table]) -> None:
    for table in tables:
        if partitions := maintenance.compact(table):
            print(f"{table.path}: {len(partitions)} partitions compacted")


def _build_exports(spark: SparkSession, options: Options) -> list[PlainExport]:
    lake = _open_lake(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    tables = lake.tables() + list(warehouse.models().values())
    return [
        PlainExport(table, f"{options.export}/{table.path.rpartition('/')[2]}")
        for table in tables
        if table.partition_by == "event_date"
    ]


def _ingest(spark: SparkSession, options: Options) -> None:
    """Stream a topic into the lake. With a warehouse, also refresh and compact every 30 minutes."""
    lake = _open_lake(spark, options)
    batch_size = options.batch_size
    keep_late = options.keep_late
    interval = None if options.once else CHECKPOINT_INTERVAL
    run = StreamRun(options.checkpoints, interval, options.state_partitions)
    if options.registry:
        if options.kafka:
            frames = read_kafka_topic(spark, options.kafka, options.source, batch_size)
        else:
            frames = read_file_topic(spark, options.source, schema.FRAMES, batch_size)
        queries = ingest.start_frame_ingest(
            frames, options.registry, lake, run, keep_late
        )
    elif options.json:
        payloads = read_file_topic(spark, options.source, schema.PAYLOADS, batch_size)
        queries = ingest.start_payload_ingest(payloads, lake, run, keep_late)
    else:
        deliveries = read_file_topic(
            spark, options.source, schema.DELIVERIES, batch_size
        )
        queries = ingest.start_ingest(deliveries, lake, run, keep_late)
    if options.warehouse:
        warehouse = Warehouse(spark, options.warehouse)
        exports = _build_exports(spark, options) if options.export else []
        for report in refresh_during_ingest(queries, lake, warehouse):
            _print_report(report)
            _compact_tables(lake.tables() + warehouse.tables())
            for export in exports:
                export.update()
    else:
        await_all(*queries)


def _refresh(spark: SparkSession, options: Options) -> int:
    """Refresh the warehouse from the lake. Exits with 1 if an error-level check fails."""
    lake = _open_lake(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    report = refresh_with_retry(lake, warehouse, _resolve_run_time(options))
    _print_report(report)
    return int(report.failed)


def _rollback(spark: SparkSession, options: Options) -> None:
    """Restore the warehouse to its state before the refresh at the given run time."""
    for name in roll_back(Warehouse(spark, options.warehouse), options.run_time):
        print(f"{name} restored")


def _export(spark: SparkSession, options: Options) -> None:
    """Export the lake and fact tables as plain date-partitioned Parquet for external readers."""
    for export in _build_exports(spark, options):
        export.update()


def _replay_frames(spark: SparkSession, options: Options) -> None:
    """Reprocess frames that were quarantined because their schema was unknown."""
    outcomes = replay_frames(
        _open_lake(spark, options), read_registry(spark, options.registry)
    )
    outcomes.groupBy("outcome").count().show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact small files in the lake, and in the warehouse if one is given."""
    _compact_tables(_open_lake(spark, options).tables())
    if options.warehouse:
        _compact_tables(Warehouse(spark, options.warehouse).tables())


def _replay_dead_letters(spark: SparkSession, options: Options) -> None:
    """Repair dead-letter records using their session's data and move them to the clean lake."""
    dead_letters.replay_dead_letters(_open_lake(spark, options)).groupBy(
        "outcome"
    ).count().show()


def _backfill_revenue(spark: SparkSession, options: Options) -> None:
    """Recompute revenue for a date range from the clean lake, including late-arriving purchases."""
    lake = _open_lake(spark, options)
    maintenance.backfill_revenue(
        read_dates(lake.clean, options.first, options.last), lake.revenue
    )


def _dedupe_revenue(spark: SparkSession, options: Options) -> None:
    """Remove duplicate revenue windows written by a topic replay."""
    maintenance.drop_replayed_windows(_open_lake(spark, options).revenue)


def _restore(spark: SparkSession, options: Options) -> None:
    """Overwrite the SCD2 and fact tables with a dataset's exports to migrate an older warehouse."""
    restore(Warehouse(spark, options.warehouse), options.dataset, *EXPORTS)


def _backfill_histories(spark: SparkSession, options: Options) -> None:
    """Rebuild both SCD2 dimensions as if the lake had been snapshotted every 30 minutes."""
    staged = stage_events(_open_lake(spark, options).clean.read())
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.dim_products.overwrite(
        dimensions.rebuild_scd2_history(staged, dimensions.PRODUCTS)
    )
    warehouse.dim_user.overwrite(
        dimensions.rebuild_scd2_history(staged, dimensions.USERS)
    )


def _repair_facts(spark: SparkSession, options: Options) -> None:
    """Upsert late-arriving events that incremental loads skipped into both fact tables."""
    staged = stage_events_low_shuffle(_open_lake(spark, options).clean.read())
    warehouse = Warehouse(spark, options.warehouse)
    for table, source_df in [
        (warehouse.fact_events, facts.event_facts(staged)),
        (warehouse.fact_purchases, facts.purchase_facts(staged)),
    ]:
        changes = facts.reconcile_facts(table, source_df, arranged=True)
        print(f"{table.path}: {changes.count()} rows added or replaced")


def _erase_users(spark: SparkSession, options: Options) -> None:
    """Apply user erasure requests and list the orphaned directories to expire from storage."""
    lake = _open_lake(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    requests = spark.read.schema(schema.ERASURE_REQUESTS).parquet(options.requests)
    removal.erase(
        lake,
        warehouse,
        removal.get_users_to_erase(requests, _resolve_run_time(options)),
    )
    for path in removal.find_orphaned_folders(lake.tables() + warehouse.tables()):
        print(path)


def _apply_retention(spark: SparkSession, options: Options) -> None:
    """Delete expired lake rows and list the orphaned directories to expire from storage."""
    lake = _open_lake(spark, options)
    policy = removal.RetentionPolicy(*map(timedelta, options.days))
    _write_or_show(
        removal.apply_retention(lake, _resolve_run_time(options), policy), options
    )
    for path in removal.find_orphaned_folders(lake.tables()):
        print(path)


def _list_unused_paths(spark: SparkSession, options: Options) -> None:
    """List files and directories that no table references, for a retention policy to expire."""
    for table in (
        _open_lake(spark, options).tables()
        + Warehouse(spark, options.warehouse).tables()
    ):
        for path in table.unused_paths():
            print(path)


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run Spark SQL on the staging views and warehouse tables."""
    publish_models(_open_lake(spark, options), Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a dataset directory."""
    _write_or_show(get_all_queries()[options.name](spark, options.dataset), options)


def _add_ingest_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="a folder of Parquet files, or a topic"
    )
    command.add_argument(
        "--checkpoints", required=True, help="where the job's progress is kept"
    )
    command.add_argument(
        "--kafka", metavar="SERVERS", help="read the source topic from Kafka"
    )
    command.add_argument(
        "--batch-size", type=int, help="most files or messages in a batch"
    )
    command.add_argument(
        "--keep-late", action="store_true", help="store purchases that come late"
    )
    encoding = command.add_mutually_exclusive_group()
    encoding.add_argument(
        "--registry", help="decode Avro frames with this table of schemas"
    )
    encoding.add_argument("--json", action="store_true", help="decode JSON payloads")
    run_mode = command.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--once", action="store_true", help="stop when the source is drained"
    )
    run_mode.add_argument(
        "--warehouse", help="refresh this warehouse beside the ingest"
    )
    command.add_argument(
        "--export", help="with --warehouse: keep plain copies in this new folder"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first start"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aisleflow")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Command, *path_args: str, **kwargs
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        command.set_defaults(run=run)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=f"the {path_arg} folder"
            )
        if "lake" in path_args:
            command.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
        return command

    _add_ingest_options(add_command("ingest", _ingest, "lake"))
    refresh = add_command("refresh", _refresh, "lake", "warehouse")
    erase = add_command("erase-users", _erase_users, "lake", "warehouse", "requests")
    retain = add_command("retain", _apply_retention, "lake")
    tiers = ("INFREQUENT", "ARCHIVE", "EXPIRED")
    retain.add_argument(
        "--days", type=int, nargs=3, default=(), metavar=tiers, help="the ages"
    )
    for command in (refresh, erase, retain):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, help="in UTC; default: now"
        )
    add_command("rollback", _rollback, "warehouse").add_argument(
        "run_time", type=datetime.fromisoformat
    )
    add_command("export", _export, "lake", "warehouse").add_argument(
        "export", help="a new folder"
    )
    add_command("replay-frames", _replay_frames, "lake", "registry")
    add_command("compact", _compact, "lake").add_argument(
        "--warehouse", help="the warehouse folder"
    )
    add_command("replay-dead-letters", _replay_dead_letters, "lake")
    backfill = add_command("backfill-revenue", _backfill_revenue, "lake")
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    add_command("dedupe-revenue", _dedupe_revenue, "lake")
    add_command("restore", _restore, "dataset", "warehouse")
    add_command("backfill-histories", _backfill_histories, "lake", "warehouse")
    add_command("repair-facts", _repair_facts, "lake", "warehouse")
    add_command("unused-paths", _list_unused_paths, "lake", "warehouse")
    sql = add_command("sql", _run_sql, "lake", "warehouse")
    sql.add_argument("statement")
    summaries = {
        name: inspect.getdoc(q).splitlines()[0] for name, q in get_all_queries().items()
    }
    query = add_command(
        "query",
        _run_query,
        "dataset",
        epilog="\n".join(f"{name:31}{summary}" for name, summary in summaries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=summaries, metavar="name")
    for command in (sql, query, retain):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command in the given SparkSession, or a new one, and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "kafka", None) and not options.registry:
        parser.error("--kafka needs --registry, as the topic holds Avro frames")
    return options.run(spark or build_session(), options) or 0
