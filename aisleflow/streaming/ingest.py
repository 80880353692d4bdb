"""Streaming ingestion of events into the clean, dead-letter and revenue lakes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.events import safe_epoch_millis
from aisleflow.schema import LONG, event_fields, record
from aisleflow.session import cached
from aisleflow.sources import intake
from aisleflow.sources.avro_frames import decode_frames, read_registry
from aisleflow.sources.json_payloads import inspect_payloads
from aisleflow.sources.lake import Lake, to_clean_rows, to_dead_letter_rows
from aisleflow.sources.table import MicroBatch
from aisleflow.sources.topic import Relay
from aisleflow.streaming.revenue import (
    is_revenue_event,
    late_purchases,
    aggregate_window_revenue,
)
from aisleflow.streaming.runner import StreamRun, await_all
from aisleflow.streaming.watermark import read_late_row_watermark

REVENUE_INPUT = record(
    log_offset=LONG,
    **event_fields(
        "event_id", "event_timestamp", "event_name", "user_id", "cart_total"
    ),
)


def land_clean(deliveries: DataFrame, lake: Lake, run: StreamRun) -> StreamingQuery:
    """Append valid deliveries to the clean lake by event date, including late arrivals."""
    return run.start("clean", to_clean_rows(deliveries), lake.clean.append)


def land_dead_letters(
    deliveries: DataFrame, lake: Lake, run: StreamRun
) -> StreamingQuery:
    """Append deliveries with a missing user or cart to the dead-letter lake."""
    return run.start(
        "dead_letter", to_dead_letter_rows(deliveries), lake.dead_letters.append
    )


def land_revenue(
    deliveries: DataFrame, lake: Lake, run: StreamRun, keep_late: bool = False
) -> StreamingQuery:
    """Append per-user revenue once for each one-minute window, when the watermark closes it.

    Spark silently drops purchases for closed windows. With ``keep_late``, purchases are unioned
    into the same micro-batch as the closed windows and checked against the watermark that the
    aggregation used, so each is either counted in a window or written to the late purchases table.
    """
    windows = aggregate_window_revenue(deliveries)
    if not keep_late:
        return run.start("revenue", windows, lake.revenue.append)

    def write_batch(df: DataFrame, batch: MicroBatch) -> None:
        watermark = read_late_row_watermark(
            lake.spark, run.checkpoint("revenue"), batch.number
        )
        with cached(df):
            lake.revenue.append(
                df.filter(col("closed").isNotNull()).select("closed.*"), batch
            )
            if watermark:
                lake.late_purchases.append(late_purchases(df, watermark), batch)

    purchases = deliveries.filter(is_revenue_event()).select(
        "log_offset", "event_id", "user_id", "event_timestamp", "cart_total"
    )
    closed_windows = windows.select(struct("*").alias("closed"))
    return run.start(
        "revenue",
        closed_windows.unionByName(purchases, allowMissingColumns=True),
        write_batch,
    )


def start_ingest(
    deliveries: DataFrame, lake: Lake, run: StreamRun, keep_late: bool = False
) -> list[StreamingQuery]:
    """Start the clean, dead-letter and revenue queries on a stream of decoded events."""
    return [
        land_clean(deliveries, lake, run),
        land_dead_letters(deliveries, lake, run),
        land_revenue(deliveries, lake, run, keep_late),
    ]


def _start_decoding(
    name: str,
    messages: DataFrame,
    write_batch: Callable[[DataFrame, MicroBatch, Relay], None],
    lake: Lake,
    run: StreamRun,
    keep_late: bool,
) -> list[StreamingQuery]:
    """Start a query that decodes and stores each message once, and a downstream revenue query."""
    relay = Relay(lake.spark, run.checkpoint(f"{name}_decoded"), REVENUE_INPUT)
    decode_query = run.start(name, messages, partial(write_batch, relay=relay))
    if run.interval is None:
        await_all(decode_query)
    return [decode_query, land_revenue(relay.stream(), lake, run, keep_late)]


def _select_revenue_input(deliveries: DataFrame) -> DataFrame:
    """Select purchases, plus a row with the overall maximum event time to advance the watermark."""
    heartbeat = deliveries.agg(
        F.max(safe_epoch_millis()).alias("event_timestamp")
    ).dropna()
    return deliveries.filter(is_revenue_event()).unionByName(
        heartbeat, allowMissingColumns=True
    )


def start_frame_ingest(
    frames: DataFrame,
    registry_path: str,
    lake: Lake,
    run: StreamRun,
    keep_late: bool = False,
) -> list[StreamingQuery]:
    """Start ingesting Avro frames, reloading the schema registry table for each batch."""

    def write_batch(df: DataFrame, batch: MicroBatch, relay: Relay) -> None:
        with cached(
            decode_frames(df, read_registry(lake.spark, registry_path))
        ) as decoded:
            relay.send(
                _select_revenue_input(intake.frames_to_deliveries(decoded)),
                batch.number,
            )
            intake.store_frames(lake, decoded, batch)

    return _start_decoding("frames", frames, write_batch, lake, run, keep_late)


def start_payload_ingest(
    payloads: DataFrame, lake: Lake, run: StreamRun, keep_late: bool = False
) -> list[StreamingQuery]:
    """Start ingesting JSON payloads."""

    def write_batch(df: DataFrame, batch: MicroBatch, relay: Relay) -> None:
        with cached(inspect_payloads(df)) as inspected:
            relay.send(
                _select_revenue_input(intake.payloads_to_deliveries(inspected)),
                batch.number,
            )
            intake.store_payloads(lake, inspected, batch)

    return _start_decoding("payloads", payloads, write_batch, lake, run, keep_late)
