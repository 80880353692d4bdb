"""Event and purchase fact tables, loaded incrementally and keyed on ``event_id``."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from aisleflow.functions.clock import EPOCH, timestamp_literal, duration_millis
from aisleflow.functions.events import PURCHASE, is_action
from aisleflow.operators.sieve import Sieve
from aisleflow.operators.upsert import upsert
from aisleflow.schema import EVENT_FACTS, PURCHASE_FACTS
from aisleflow.sources.files import HIGH_COMPRESSION_CODEC
from aisleflow.sources.scratch import materialize
from aisleflow.sources.table import Table, partition_of
from aisleflow.warehouse.staging import ACTION_FIELDS, stage_events, stage_purchases


def event_facts(staged: DataFrame) -> DataFrame:
    """Select the event fact columns from staged events with a non-null ``event_id``."""
    return staged.filter(col("event_id").isNotNull()).select(EVENT_FACTS.names)


def purchase_facts(staged: DataFrame) -> DataFrame:
    """Return the staged purchases with their order details."""
    return staged.filter(is_action(PURCHASE)).select(PURCHASE_FACTS.names)


def high_water_mark(table: Table) -> datetime | None:
    """Return a table's maximum ``event_time``, scanning only its latest date partition."""
    dates = {partition_of(folder) for folder in table.folders()} - {None}
    if not dates:
        return None
    return table.read(table.folders([max(dates)])).agg(F.max("event_time")).first()[0]


def filter_facts_after_watermark(
    facts: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return facts strictly after the high-water mark, or all facts if there is none."""
    return (
        facts
        if watermark is None
        else facts.filter(col("event_time") > timestamp_literal(watermark))
    )


def filter_deliveries_after_watermark(
    deliveries: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return deliveries sent strictly after the high-water mark, using predicate pushdown.

    This is safe to apply before staging: an event's latest delivery is after the high-water mark
    if and only if any of its deliveries is.
    """
    return (
        deliveries
        if watermark is None
        else deliveries.filter(
            col("event_timestamp") > duration_millis(watermark - EPOCH)
        )
    )


def load_incremental(
    table: Table,
    deliveries: DataFrame,
    to_facts: Callable[[DataFrame], DataFrame],
    arranged: bool = False,
) -> int:
    """Upsert facts after the table's high-water mark and return the number of rows replaced.

    Facts at or before the high-water mark are always skipped; use :func:`reconcile_facts` to
    backfill them. Set ``arranged`` to write without a shuffle if facts are already clustered by date.
    """
    watermark = high_water_mark(table)
    new_facts = filter_facts_after_watermark(
        to_facts(filter_deliveries_after_watermark(deliveries, watermark)), watermark
    )
    return upsert(table, new_facts, "event_id", arranged)


def load_events(table: Table, valid_deliveries: DataFrame) -> int:
    """Load event facts from valid deliveries using :func:`load_incremental`."""
    return load_incremental(
        table, valid_deliveries, lambda df: event_facts(stage_events(df, ACTION_FIELDS))
    )


def load_purchases(table: Table, valid_deliveries: DataFrame) -> int:
    """Load purchase facts from valid deliveries using :func:`load_incremental`."""
    return load_incremental(
        table, valid_deliveries, lambda df: purchase_facts(stage_purchases(df))
    )


def reconcile_facts(
    table: Table, facts: DataFrame, arranged: bool = False
) -> DataFrame:
    """Upsert all missing or changed facts, regardless of the high-water mark.

    Facts that are definitely new bypass the comparison join. If they are already clustered by date
    (``arranged``), they are not shuffled at all.

    Returns the ``event_id`` and ``outcome`` (``added`` or ``replaced``) of each upserted fact.
    """
    values = struct(*[name for name in table.schema.names if name != "event_id"])
    existing_facts = table.read()
    overlap_filter = Sieve.of_repeats("event_id", existing_facts, facts)
    existing_values = overlap_filter.caught(existing_facts).select(
        "event_id", values.alias("stored")
    )
    mismatched_facts = (
        overlap_filter.caught(facts)
        .join(existing_values, "event_id", "left")
        .filter(~values.eqNullSafe(col("stored")))
        .withColumn(
            "outcome", when(col("stored").isNull(), "added").otherwise("replaced")
        )
        .drop("stored")
    )
    new_facts = overlap_filter.passed(facts).withColumn("outcome", lit("added"))
    changes = materialize(
        new_facts.unionByName(table.arrange(mismatched_facts)),
        compression=HIGH_COMPRESSION_CODEC,
    )
    upsert(table, changes, "event_id", arranged)
    return changes.select("event_id", "outcome")


def preview_incremental_load(existing_facts: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a one-row dry-run summary of :func:`load_incremental`.

    Counts the facts it would load, skip as already loaded, and permanently miss as late arrivals.
    """
    row_count = existing_facts.agg(count("*")).scalar()
    watermark = existing_facts.agg(F.max("event_time")).scalar()
    is_newer = col("newer")
    return (
        facts.join(
            existing_facts.select("event_id", lit(True).alias("known")),
            "event_id",
            "left",
        )
        .withColumn("newer", coalesce(col("event_time") > watermark, lit(True)))
        .agg(
            count_if(is_newer).alias("newer_rows"),
            count_if(~is_newer & col("known").isNotNull()).alias("known_rows"),
            count_if(~is_newer & col("known").isNull()).alias("missed_rows"),
        )
        .select(row_count.alias("stored_rows"), watermark.alias("high_water_mark"), "*")
    )
