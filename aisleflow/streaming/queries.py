"""Entry points that run each streaming job on a dataset folder until its topic is drained.

Lakes, tables and checkpoints are written to a new workspace, and results are read back from there.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aisleflow.plans.quarantine import replay_frames
from aisleflow.schema import EVENT_FIELDS, FRAMES
from aisleflow.sources.avro_frames import read_registry
from aisleflow.sources.dataset import read_table, stream_table
from aisleflow.sources.lake import Lake
from aisleflow.sources.scratch import new_workspace
from aisleflow.sources.table import Table
from aisleflow.sources.topic import read_file_topic, replay_in_parts
from aisleflow.streaming import ingest, live_tables, windows
from aisleflow.streaming.runner import StreamRun, await_all, stopping
from aisleflow.warehouse.dimensions import get_current_versions
from aisleflow.warehouse.inputs import deliveries, create_empty_lake

# Arrival times that mark the end of two outages in the recorded topic. Replays pause at each one.
FIRST_PAUSE = datetime(2025, 3, 10)
SECOND_PAUSE = datetime(2025, 3, 24)

# Use a short trigger interval so replays don't wait ten seconds for each micro-batch.
REPLAY_INTERVAL = timedelta(milliseconds=100)

TableJob = Callable[[DataFrame, Table, StreamRun], StreamingQuery]


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_workspace(spark, "checkpoints"))


def _new_table(spark: SparkSession, schema: StructType) -> Table:
    return Table(spark, new_workspace(spark, "table"), schema)


def _stream_events(spark: SparkSession, dataset: str) -> DataFrame:
    return stream_table(spark, dataset, "shop_events")


def _run_to_table(table: Table, job: TableJob, dataset: str) -> DataFrame:
    await_all(job(_stream_events(table.spark, dataset), table, _new_run(table.spark)))
    return table.read()


def ingest_event_stream(spark: SparkSession, dataset: str) -> DataFrame:
    """Run ingestion and return row counts and amounts by date for its three lake tables."""
    lake = create_empty_lake(spark)
    await_all(
        *ingest.start_ingest(_stream_events(spark, dataset), lake, _new_run(spark))
    )
    return lake.totals()


def ingest_resume_after_stop(spark: SparkSession, dataset: str) -> DataFrame:
    """Stop ingestion midway, resume it, restart it with no new input, and return lake totals."""
    topic = new_workspace(spark, "topic")
    lake = create_empty_lake(spark)
    run = _new_run(spark)

    def run_until_drained() -> None:
        await_all(*ingest.start_ingest(read_file_topic(spark, topic), lake, run))

    for _ in replay_in_parts(deliveries(spark, dataset), topic, [SECOND_PAUSE]):
        run_until_drained()
    run_until_drained()
    return lake.totals()


def _frame_outcomes(lake: Lake) -> DataFrame:
    def read_with_outcome(table: Table, outcome: str) -> DataFrame:
        offset = col("log_offset").alias("frame_offset")
        return table.read().select(offset, lit(outcome).alias("outcome"), *EVENT_FIELDS)

    rejected = lake.rejected_frames.read().select("frame_offset", "outcome")
    decoded = read_with_outcome(lake.clean, "clean").union(
        read_with_outcome(lake.dead_letters, "dead_letter")
    )
    return decoded.unionByName(rejected, allowMissingColumns=True)


def ingest_wire_frames(spark: SparkSession, dataset: str) -> DataFrame:
    """Ingest the binary topic and return each frame's outcome and decoded fields."""
    frames = stream_table(spark, dataset, "wire_frames")
    lake = create_empty_lake(spark)
    registry_path = f"{dataset}/wire_schemas.parquet"
    await_all(*ingest.start_frame_ingest(frames, registry_path, lake, _new_run(spark)))
    return _frame_outcomes(lake)


def replay_quarantined_frames(spark: SparkSession, dataset: str) -> DataFrame:
    """Register the latest writer schema during ingestion, then replay the quarantined frames."""
    topic = new_workspace(spark, "topic")
    registry_path = new_workspace(spark, "registry")
    frames, schemas = (
        read_table(spark, dataset, name) for name in ("wire_frames", "wire_schemas")
    )
    is_latest = col("schema_version") == schemas.agg(F.max("schema_version")).scalar()
    schema_batches = [schemas.filter(~is_latest), schemas.filter(is_latest)]
    lake = create_empty_lake(spark)
    run = StreamRun(new_workspace(spark, "checkpoints"), REPLAY_INTERVAL)
    frames.filter(lit(False)).write.parquet(topic)
    schemas.filter(lit(False)).write.parquet(registry_path)
    queries = ingest.start_frame_ingest(
        read_file_topic(spark, topic, FRAMES), registry_path, lake, run
    )
    replay_steps = replay_in_parts(frames, topic, [SECOND_PAUSE])
    with stopping(queries):
        for schema_batch in schema_batches:
            schema_batch.write.mode("append").parquet(registry_path)
            next(replay_steps)
            for query in queries:
                query.processAllAvailable()
    quarantined = lake.rejected_frames.read().selectExpr(
        "frame_offset", "outcome AS quarantined"
    )
    replay_frames(lake, read_registry(spark, registry_path))
    first_outcome = coalesce("quarantined", "outcome").alias("first_outcome")
    outcomes = _frame_outcomes(lake).join(quarantined, "frame_offset", "left")
    return outcomes.select("frame_offset", first_outcome, "outcome", *EVENT_FIELDS)


def land_clean_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream valid deliveries into the clean lake table and return its contents."""
    lake = create_empty_lake(spark)
    await_all(ingest.land_clean(_stream_events(spark, dataset), lake, _new_run(spark)))
    return lake.clean.read().select(*EVENT_FIELDS, "ts", "event_date")


def land_dead_letters(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream invalid deliveries into the dead-letter table and return its contents."""
    lake = create_empty_lake(spark)
    await_all(
        ingest.land_dead_letters(_stream_events(spark, dataset), lake, _new_run(spark))
    )
    return lake.dead_letters.read().select(*EVENT_FIELDS, "event_date")


def land_minute_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return revenue per user for each one-minute window closed by the watermark."""
    lake = create_empty_lake(spark)
    await_all(
        ingest.land_revenue(_stream_events(spark, dataset), lake, _new_run(spark))
    )
    return lake.revenue.read()


def stream_late_purchases(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the topic in three parts and return purchases too late for their revenue window."""
    topic = new_workspace(spark, "topic")
    lake = create_empty_lake(spark)
    run = _new_run(spark)
    for _ in replay_in_parts(
        deliveries(spark, dataset), topic, [FIRST_PAUSE, SECOND_PAUSE]
    ):
        events = read_file_topic(spark, topic)
        await_all(
            ingest.land_clean(events, lake, run),
            ingest.land_revenue(events, lake, run, keep_late=True),
        )
    return lake.late_purchases.read()


def stream_dedup_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Deduplicate the stream, keeping the first valid delivery of each event."""
    table = _new_table(spark, live_tables.DEDUPLICATED_EVENTS)
    return _run_to_table(table, live_tables.start_first_copies, dataset)


def stream_current_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each user's latest attributes, updated incrementally from the stream."""
    users = live_tables.CurrentUsers(spark, new_workspace(spark, "users"))
    await_all(users.start(_stream_events(spark, dataset), _new_run(spark)))
    return users.read()


def stream_live_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Build the daily funnel from the stream, using the stored user dimension for attribution."""
    funnel = live_tables.LiveFunnel(spark, new_workspace(spark, "funnel"))
    users = get_current_versions(read_table(spark, dataset, "user_versions"))
    await_all(funnel.start(_stream_events(spark, dataset), users, _new_run(spark)))
    return funnel.read()


def stream_gap_sessions(spark: SparkSession, dataset: str) -> DataFrame:
    """Return completed visits per client, split by a 30-minute inactivity gap, not session ID."""
    return _run_to_table(
        _new_table(spark, windows.VISITS), windows.start_visits, dataset
    )


def stream_cart_reminders(spark: SparkSession, dataset: str) -> DataFrame:
    """Return a reminder for each cart with no purchase or further add-to-cart for 30 minutes."""
    return _run_to_table(
        _new_table(spark, windows.REMINDERS), windows.start_cart_reminders, dataset
    )


def stream_checkout_matches(spark: SparkSession, dataset: str) -> DataFrame:
    """Join each checkout to purchases in the same session within the next 15 minutes."""
    table = _new_table(spark, windows.CHECKOUT_MATCHES)
    return _run_to_table(table, windows.start_checkout_matches, dataset)


def stream_trending_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    table = _new_table(spark, windows.TRENDING)
    return _run_to_table(table, windows.start_trending_products, dataset)
