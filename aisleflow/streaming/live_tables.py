"""Tables updated incrementally from the stream, with no watermark so late rows always count."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from aisleflow.functions.clock import date_key, from_millis
from aisleflow.functions.events import event_time, is_valid
from aisleflow.operators.joins import skew_join
from aisleflow.operators.upsert import merge_by_key
from aisleflow.schema import FUNNEL_COUNTS, LONG, TEXT, TIME, event_fields, record
from aisleflow.session import cached
from aisleflow.sources.scratch import materialize
from aisleflow.sources.table import MicroBatch, Table, partition_of
from aisleflow.streaming.runner import StreamRun
from aisleflow.warehouse.dimensions import USERS
from aisleflow.warehouse.funnel import (
    FUNNEL_STEPS,
    attribute_sessions,
    get_client_sources,
    merge_step_flags,
)

DEDUPLICATED_EVENTS = record(
    event_id=TEXT,
    log_offset=LONG,
    **event_fields("session_id", "user_id"),
    event_time=TIME,
    **event_fields("event_name", "cart_total"),
)
CURRENT_USERS = record(
    **event_fields(USERS.key, *USERS.traits),
    first_seen_at=TIME,
    last_seen_at=TIME,
    deliveries=LONG,
)
DAILY_FUNNEL = record(event_date=TEXT, utm_source=TEXT, **FUNNEL_COUNTS)
SESSION_STEPS = record(
    event_date=TEXT,
    utm_source=TEXT,
    session_id=TEXT,
    **dict.fromkeys(FUNNEL_STEPS, BooleanType()),
)

USER_BUCKETS = 32
# Compact a date partition of the session steps table once it reaches this many folders.
MAX_FOLDERS_PER_DATE = 8

_FUNNEL_GROUP_KEYS = ("event_date", "utm_source")


def _filter_valid_session_events(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(is_valid() & col("session_id").isNotNull())


def start_first_copies(
    deliveries: DataFrame, table: Table, run: StreamRun
) -> StreamingQuery:
    """Deduplicate by ``event_id``, appending each event's valid delivery with the lowest offset.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle every duplicate of a
    hot key. An aggregation picks the first row and combines duplicates map-side. It emits a running
    count for each event in the batch, and the event is new if that equals its count in the batch.
    """
    valid_df = deliveries.filter(is_valid()).withColumn("event_time", event_time())
    event_struct = struct(
        *[name for name in DEDUPLICATED_EVENTS.names if name != "event_id"]
    )
    running_counts = valid_df.groupBy("event_id").agg(
        F.min(event_struct).alias("first"), F.count("*").alias("copies")
    )
    batch_decrements = valid_df.select("event_id", lit(-1).alias("copies"))

    def write_batch(df: DataFrame, batch: MicroBatch) -> None:
        agg_exprs = [F.min("first").alias("first"), F.sum("copies").alias("earlier")]
        new_events = df.groupBy("event_id").agg(*agg_exprs).filter(col("earlier") == 0)
        table.append(new_events.select("event_id", "first.*"), batch)

    combined_df = running_counts.unionByName(batch_decrements, allowMissingColumns=True)
    return run.start(
        "first_copies", combined_df, write_batch, "update", growing_state=True
    )


class CurrentUsers:
    """A persisted table of each user's latest attributes, keyed on ``user_id``.

    Users are hash-partitioned by ID into ``buckets`` folders, and a batch rewrites only the
    affected buckets. The bucket count is fixed for the table's lifetime; for a large table, set it
    well above the number of users per batch.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = USER_BUCKETS):
        bucket_expr = f"pmod(hash(user_id), {buckets})"
        self.users = Table(spark, f"{root}/users", CURRENT_USERS, "bucket", bucket_expr)

    def start(self, deliveries: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start upserting users by event time, so late rows never overwrite newer attributes."""
        changed_users = (
            _filter_valid_session_events(deliveries)
            .groupBy("user_id")
            .agg(
                F.max(struct("event_timestamp", "log_offset", *USERS.traits)).alias(
                    "newest"
                ),
                from_millis(F.min("event_timestamp")).alias("first_seen_at"),
                from_millis(F.max("event_timestamp")).alias("last_seen_at"),
                F.count("*").alias("deliveries"),
            )
            .select("*", "newest.*")
        )
        return run.start(
            "current_users", changed_users, self.add, "update", growing_state=True
        )

    def add(self, changed_users: DataFrame, batch: MicroBatch) -> None:
        """Idempotently upsert the users changed in a batch."""
        with cached(changed_users.select(CURRENT_USERS.names)) as changes:
            affected_buckets = (
                changes.select(self.users.partition()).distinct().collect()
            )
            folders = self.users.folders({bucket for (bucket,) in affected_buckets})
            self.users.replace(
                folders,
                merge_by_key(self.users.read(folders), changes, "user_id"),
                batch,
            )

    def read(self) -> DataFrame:
        """Read the users as of the last committed batch."""
        return self.users.read()


def _compute_funnel_increments(
    batch_steps: DataFrame, existing_steps: DataFrame
) -> DataFrame:
    """Return per-session funnel increments for sessions and steps not yet in ``existing_steps``."""
    join_keys = [*_FUNNEL_GROUP_KEYS, "session_id"]
    prior_steps = merge_step_flags(
        skew_join(existing_steps, batch_steps, join_keys, "left_semi"),
        _FUNNEL_GROUP_KEYS,
    )
    is_new = {
        step: col(step) & ~col("before")[step].eqNullSafe(True) for step in FUNNEL_STEPS
    }
    is_new["total_sessions"] = col("before").isNull()
    joined_df = skew_join(
        batch_steps,
        prior_steps.select(*join_keys, struct(*FUNNEL_STEPS).alias("before")),
        join_keys,
        "left",
    )
    increments = [flag.cast("long").alias(name) for name, flag in is_new.items()]
    return joined_df.select(*_FUNNEL_GROUP_KEYS, *increments)


class LiveFunnel:
    """A persisted funnel by date and source, backed by a table of per-session steps.

    Exact distinct counts require every session seen so far. Sessions are stored in a
    date-partitioned table rather than in streaming state, so inactive dates add no overhead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.sessions = Table(
            spark, f"{root}/session_steps", SESSION_STEPS, "event_date"
        )
        self.funnel = Table(spark, f"{root}/daily_funnel", DAILY_FUNNEL, "event_date")

    def start(
        self, deliveries: DataFrame, users: DataFrame, run: StreamRun
    ) -> StreamingQuery:
        """Start updating the funnel, attributing events to the sources of their client's users."""
        events = _filter_valid_session_events(deliveries).select(
            date_key(event_time()).alias("event_date"),
            "client_id",
            "session_id",
            "event_name",
        )
        sources = materialize(get_client_sources(users))
        return run.start(
            "live_funnel", events, lambda df, batch: self.add(df, sources, batch)
        )

    def add(self, events: DataFrame, sources: DataFrame, batch: MicroBatch) -> None:
        """Record a batch's session steps and increment the funnel counts for the new ones.

        Only sessions in the batch are looked up and counted. Their steps are committed last, so
        a retried batch either computes the same increments or is skipped by the funnel table.
        """
        staged_folders = self.sessions.write(
            attribute_sessions(events, sources, by=["event_date"])
        )
        dates = {partition_of(folder) for folder in staged_folders}
        session_folders = self.sessions.folders(dates)
        funnel_folders = self.funnel.folders(dates)
        counts = (
            _compute_funnel_increments(
                self.sessions.read(staged_folders), self.sessions.read(session_folders)
            )
            .unionByName(self.funnel.read(funnel_folders))
            .groupBy(*_FUNNEL_GROUP_KEYS)
            .agg(*[F.sum(name).alias(name) for name in FUNNEL_COUNTS])
        )
        self.funnel.replace(funnel_folders, counts, batch)
        self.sessions.publish(staged_folders, batch=batch)
        self._merge_sessions()

    def _merge_sessions(self) -> None:
        """Compact fragmented date partitions to bound the number of folders each batch reads."""
        folder_counts = Counter(map(partition_of, self.sessions.folders()))
        dates_to_compact = {
            day for day, count in folder_counts.items() if count >= MAX_FOLDERS_PER_DATE
        }
        if folders := self.sessions.folders(dates_to_compact):
            self.sessions.replace(
                folders,
                merge_step_flags(self.sessions.read(folders), _FUNNEL_GROUP_KEYS),
            )

    def read(self) -> DataFrame:
        """Read the funnel as of the last committed batch."""
        return self.funnel.read().withColumn(
            "event_date", col("event_date").cast("date")
        )
