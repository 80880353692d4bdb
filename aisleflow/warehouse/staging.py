"""Staging layer: deduplicated, normalized events and revenue windows with a non-null user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from aisleflow.functions.clock import date_key, parse_partition_date
from aisleflow.functions.events import PURCHASE, event_time, is_action
from aisleflow.operators.ranking import latest_per_key
from aisleflow.operators.sieve import Sieve
from aisleflow.operators.upsert import locate_matching_keys
from aisleflow.schema import EVENT_FIELDS
from aisleflow.session import cached
from aisleflow.sources.table import Table

STAGED_COLUMNS = (
    "session_id",
    "client_id",
    "user_id",
    "ip_address",
    "device_category",
    "os_browser",
    "utm_source",
    "event_id",
    "event_time",
    "event_name",
    "page_url",
    "product_id",
    "category",
    "price",
    "quantity",
    "cart_total",
    "transaction_id",
    "event_date",
)

# The leading event fields (user, action and time), excluding page and product details.
ACTION_FIELDS = tuple(EVENT_FIELDS)[: tuple(EVENT_FIELDS).index("page_url")]

_EMPTY_AS_NULL_COLUMNS = ("product_id", "category", "transaction_id")


def newest_copies(
    clean_df: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the latest record for each event ID, across all dates.

    Timestamp ties are broken field by field, so the result never depends on row order. Later
    fields cannot affect the earlier fields of the result, so a caller that needs only a prefix
    of the fields, such as ``ACTION_FIELDS``, can keep the long URLs out of the shuffle.
    """
    return latest_per_key(clean_df.select(*fields), ["event_id"], ["event_timestamp"])


def deduplicate_low_shuffle(
    clean_df: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Deduplicate like :func:`newest_copies`, for stored rows cheaper to rescan than to shuffle.

    Only duplicate candidates are shuffled. They are deduplicated and rebalanced by date, so input
    already ordered by date can be written to date partitions without another shuffle.
    """
    return _deduplicate_candidates(
        clean_df.select(*fields), Sieve.of_repeats("event_id", clean_df)
    )


def _deduplicate_candidates(events_df: DataFrame, duplicate_filter: Sieve) -> DataFrame:
    """Implement :func:`deduplicate_low_shuffle` given a filter matching every duplicated ID.

    False positives in the filter are allowed.
    """
    latest_df = newest_copies(duplicate_filter.caught(events_df), events_df.columns)
    rebalanced_df = latest_df.withColumn("_date", date_key(event_time())).hint(
        "rebalance", "_date"
    )
    return duplicate_filter.passed(events_df).unionByName(rebalanced_df.drop("_date"))


def upsert_new_deliveries(target: Table, source: Table) -> None:
    """Incrementally upsert clean lake records into a table of :func:`newest_copies` results.

    Only unprocessed source folders are read, regardless of date. Their rows are deduplicated
    against the target folders that contain a matching event ID. Deduplication is associative and
    idempotent, so the result equals a full refresh and reprocessing a row after compaction has no
    effect. The same filter identifies both the affected folders and the duplicate candidates.
    """
    folders = source.folders()
    if not (new_folders := set(folders).difference(target.version().absorbed)):
        return
    incoming_df = source.read(new_folders).select(*EVENT_FIELDS)
    duplicate_filter = Sieve.of_repeats("event_id", target.read(), incoming_df)
    with cached(duplicate_filter.words):
        affected_folders = locate_matching_keys(target, incoming_df, duplicate_filter)
        combined_df = incoming_df.union(
            target.read(affected_folders).select(*EVENT_FIELDS)
        )
        latest_df = _deduplicate_candidates(combined_df, duplicate_filter).withColumn(
            "event_date", date_key(event_time())
        )
        written = target.write(latest_df, arranged=True)
    target.publish(written, retired=affected_folders, absorbed=folders)


def normalize_events(latest_df: DataFrame) -> DataFrame:
    """Drop deduplicated events without a session, nullify empty IDs and add event time and date."""
    nullable_columns = [
        name for name in _EMPTY_AS_NULL_COLUMNS if name in latest_df.columns
    ]
    nullif_exprs = {name: nullif(name, lit("")) for name in nullable_columns}
    staged_df = (
        latest_df.filter(col("session_id").isNotNull())
        .withColumns({**nullif_exprs, "event_time": event_time()})
        .withColumn("event_date", col("event_time").cast("date"))
    )
    available_columns = set(staged_df.columns)
    return staged_df.select(
        [name for name in STAGED_COLUMNS if name in available_columns]
    )


def stage_events(
    clean_df: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return each event's latest record if it has a session, converting empty IDs to null."""
    return normalize_events(newest_copies(clean_df, fields))


def stage_events_low_shuffle(
    clean_df: DataFrame, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Return the :func:`stage_events` rows, partitioned as in :func:`deduplicate_low_shuffle`."""
    return normalize_events(deduplicate_low_shuffle(clean_df, fields))


def stage_purchases(clean_df: DataFrame) -> DataFrame:
    """Return the staged purchase events without staging the other events.

    A duplicate with a different event name can supersede a purchase, so all records sharing a
    purchase's ID are deduplicated together. Non-purchase records only need ``ACTION_FIELDS`` for
    this. A bounded-size key filter selects the candidates, so unrelated records are not shuffled
    even when the purchases are too large to broadcast.
    """
    is_purchase = is_action(PURCHASE)
    detail_exprs = {
        name: when(is_purchase, col(name))
        for name in EVENT_FIELDS
        if name not in ACTION_FIELDS
    }
    candidates_df = Sieve.of_keys("event_id", clean_df.filter(is_purchase)).caught(
        clean_df.withColumns(detail_exprs)
    )
    return stage_events(candidates_df).filter(is_purchase)


def stage_revenue(revenue_df: DataFrame) -> DataFrame:
    """Drop revenue windows without a user and parse the partition date (null if invalid)."""
    parsed_df = revenue_df.withColumn(
        "event_date", parse_partition_date(col("event_date"))
    )
    return parsed_df.filter(col("user_id").isNotNull())


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view for ``spark.sql`` and return it."""
    df.createOrReplaceTempView(name)
    return df
