"""Monitors for the raw producer feed, before any processing."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    floor,
    min_by,
    struct,
    trim,
    when,
)

from aisleflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_millis,
    duration_millis,
    period_start,
)
from aisleflow.functions.events import delivery_delay, is_valid
from aisleflow.operators.joins import skew_join
from aisleflow.schema import EVENT_FIELDS
from aisleflow.sources.avro_frames import OUTCOMES, decode_frames
from aisleflow.sources.json_payloads import explode_payload_fields

# A longer delay indicates a reset client clock rather than a late delivery.
MAX_PLAUSIBLE_DELAY = 365 * DAY


def summarize_ingest_health(deliveries: DataFrame) -> DataFrame:
    """Count dead letters by cause, redeliveries and changed timestamps per arrival hour."""
    redelivered_events = (
        deliveries.groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            F.min("log_offset").alias("first_offset"),
            min_by("event_timestamp", "log_offset").alias("first_timestamp"),
        )
        .filter(col("copies") > 1)
    )
    return (
        skew_join(deliveries, redelivered_events, ["event_id"], "left")
        .groupBy(period_start(col("arrived_at"), HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("deliveries"),
            count_if(col("user_id").isNull()).alias("null_users"),
            count_if(col("cart_total").isNull()).alias("null_carts"),
            count_if(~is_valid()).alias("dead_letters"),
            (count_if(~is_valid()) / count("*")).alias("dead_letter_share"),
            count_if(col("log_offset") > col("first_offset")).alias("redeliveries"),
            count_if(col("event_timestamp") != col("first_timestamp")).alias(
                "restamped"
            ),
        )
    )


def find_delivery_stalls(
    deliveries: DataFrame,
    late_threshold: timedelta = 3 * MINUTE,
    slot_size: timedelta = 10 * MINUTE,
    min_late_deliveries: int = 5,
) -> DataFrame:
    """Find event-time intervals in which most deliveries of an event type arrived late.

    Some late data is normal. A stall is a run of consecutive time slots, each with more than half
    its deliveries delayed beyond ``late_threshold``. It is reported only if it contains at least
    ``min_late_deliveries`` late deliveries.
    """
    delay = delivery_delay()
    is_late = delay > duration_millis(late_threshold)
    # Gaps and islands: consecutive slots share the same value of slot minus row number.
    # The window holds only one row per stalled slot.
    row_number = F.row_number().over(Window.partitionBy("event_name").orderBy("slot"))
    return (
        deliveries.filter(delay <= duration_millis(MAX_PLAUSIBLE_DELAY))
        .groupBy(
            "event_name",
            floor(col("event_timestamp") / duration_millis(slot_size)).alias("slot"),
        )
        .agg(
            count("*").alias("deliveries"),
            count_if(is_late).alias("held_back"),
            F.max("arrived_at").alias("cleared_at"),
        )
        .filter(2 * col("held_back") > col("deliveries"))
        .withColumn("stall", col("slot") - row_number)
        .groupBy("event_name", "stall")
        .agg(
            from_millis(F.min("slot") * duration_millis(slot_size)).alias("started_at"),
            from_millis((F.max("slot") + 1) * duration_millis(slot_size)).alias(
                "ended_at"
            ),
            F.sum("deliveries").alias("deliveries"),
            F.sum("held_back").alias("held_back"),
            F.max("cleared_at").alias("cleared_at"),
        )
        .filter(col("held_back") >= min_late_deliveries)
        .drop("stall")
    )


def detect_clock_skew(deliveries: DataFrame) -> DataFrame:
    """Find clients whose clock ran ahead of the broker's or was reset to the distant past.

    A fast clock advances the streaming watermark and the fact tables' high-water marks, making
    other clients' rows count as late. A reset clock assigns events to the wrong date.
    """
    delay = delivery_delay()
    return (
        deliveries.groupBy("client_id")
        .agg(
            count("*").alias("deliveries"),
            count_if(delay < 0).alias("ahead_deliveries"),
            F.max(when(delay < 0, -delay)).alias("max_ahead_ms"),
            count_if(delay > duration_millis(MAX_PLAUSIBLE_DELAY)).alias(
                "reset_deliveries"
            ),
        )
        .filter("ahead_deliveries + reset_deliveries > 0")
    )


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ from the most common spelling only in case, padding or Unicode form.

    Reports compare strings exactly, so each variant ends up in a separate group.
    """
    spelling_counts = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("label", collate(trim("spelling"), "UNICODE_CI"))
    )
    canonical_spellings = spelling_counts.groupBy("column_name", "label").agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("row_count").alias("usual_row_count"),
    )
    return (
        spelling_counts.join(canonical_spellings, ["column_name", "label"])
        .filter(col("spelling") != col("usual_spelling"))
        .drop("label")
    )


def summarize_schema_usage(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Count frames by outcome per arrival date and writer schema, to track schema rollouts.

    ``schema_id`` is null for frames without a header, and ``schema_version`` is null for
    unregistered IDs.
    """

    def count_outcome(outcome: str) -> Column:
        return count_if(col("outcome") == outcome).alias(outcome)

    usage = (
        decode_frames(frames, registry)
        .groupBy(col("arrived_at").cast("date").alias("arrival_date"), "schema_id")
        .agg(count("*").alias("frames"), *map(count_outcome, OUTCOMES))
    )
    return usage.join(registry, "schema_id", "left").select(
        "arrival_date", "schema_id", "schema_version", "frames", *OUTCOMES
    )


def summarize_field_usage(payloads: DataFrame) -> DataFrame:
    """Summarize how often and when each field name and JSON type is sent, to spot schema drift."""
    return (
        explode_payload_fields(payloads)
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("occurrences"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )
