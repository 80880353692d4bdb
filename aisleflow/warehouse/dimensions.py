"""SCD Type 2 user and product dimensions: one row per version, open until an attribute changes."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    md5,
    posexplode,
    struct,
    when,
)

from aisleflow.functions.clock import timestamp_literal, period_end
from aisleflow.functions.events import EVENT_ORDER
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ranking import latest_per_key
from aisleflow.operators.sieve import Sieve
from aisleflow.sources.table import Table, partition_of

SNAPSHOT_PERIOD = timedelta(minutes=30)

# History tables are partitioned by version status. Closed versions are immutable.
OPEN, CLOSED = "open", "closed"
VERSION_STATE = f"if(valid_to is null, '{OPEN}', '{CLOSED}')"


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension's natural key (``key``) and tracked attributes (``traits``).

    A change to any tracked attribute opens a new version.
    """

    key: str
    traits: tuple[str, ...]

    def state(self) -> Column:
        """Return the tracked attributes as a struct, which makes comparisons null-safe."""
        return struct(*self.traits)


PRODUCTS = Dimension("product_id", ("category", "price"))
USERS = Dimension(
    "user_id",
    ("client_id", "ip_address", "device_category", "os_browser", "utm_source"),
)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current versions, whose ``valid_to`` is null."""
    return history.filter(col("valid_to").isNull())


def _select_dimension_attributes(staged: DataFrame, dimension: Dimension) -> DataFrame:
    keyed_events = staged.filter(col(dimension.key).isNotNull())
    return keyed_events.select(dimension.key, *EVENT_ORDER, *dimension.traits)


def get_latest_attributes(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the tracked attributes from the latest event for each key."""
    attributes = _select_dimension_attributes(staged, dimension)
    return latest_per_key(attributes, [dimension.key], EVENT_ORDER).drop(*EVENT_ORDER)


def prefilter_latest_events(staged: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Prefilter events to the candidates that :func:`get_latest_attributes` needs.

    The result contains the events at each key's latest timestamp and may include a few false
    positives. An event appears once for each dimension that may need it, with that dimension's
    index in the ``dimension`` column.

    Selecting the full latest row sorts every row in a task, whereas the maximum timestamp needs
    no sort. The input is scanned twice in total, so this works best on materialized data.
    """
    key_cols = [dimension.key for dimension in dimensions]
    attribute_cols = [name for dimension in dimensions for name in dimension.traits]
    columns = dict.fromkeys([*key_cols, *EVENT_ORDER, *attribute_cols])
    exploded_keys = posexplode(array(*key_cols)).alias("dimension", "_key")
    keyed_events = staged.select(*columns, exploded_keys).filter(
        col("_key").isNotNull()
    )
    latest_times = keyed_events.groupBy("dimension", "_key").agg(
        F.max("event_time").alias("event_time")
    )
    composite_key = struct("dimension", "_key", "event_time")
    latest_filter = Sieve.of_keys(
        "_moment", latest_times.withColumn("_moment", composite_key)
    )
    return latest_filter.caught(keyed_events.withColumn("_moment", composite_key)).drop(
        "_moment", "_key"
    )


def _build_scd2_versions(
    attributes: DataFrame, dimension: Dimension, valid_from: Column, valid_to: Column
) -> DataFrame:
    versions = attributes.withColumns(
        {"updated_at": valid_from, "valid_from": valid_from, "valid_to": valid_to}
    )
    version_key = concat_ws("@", dimension.key, col("valid_from").cast("string"))
    return versions.withColumn("scd_id", md5(version_key))


def merge_scd2_snapshot(
    history: DataFrame, updates: DataFrame, dimension: Dimension, run_time: datetime
) -> DataFrame:
    """Merge a snapshot taken at ``run_time`` into an SCD2 history and return the result.

    Open versions whose attributes changed are closed, and new or changed keys get a new version.
    Keys missing from ``updates`` are left unchanged, and the merge is idempotent. Keys that
    already have a version from this run are also skipped: a retry may see newer events than the
    first attempt did, and those are deferred to the next run.
    """
    key = dimension.key
    run_ts = timestamp_literal(run_time)
    already_merged = history.filter(col("valid_from") >= run_ts)
    updates = updates.join(already_merged, key, "left_anti").withColumn(
        "_state", dimension.state()
    )
    is_outdated = col("valid_to").isNull() & (dimension.state() != col("_state"))
    existing_versions = skew_join(
        history, updates.select(key, "_state"), [key], "left"
    ).withColumn("valid_to", when(is_outdated, run_ts).otherwise(col("valid_to")))
    current_versions = get_current_versions(history).select(
        key, dimension.state().alias("_state")
    )
    changes = updates.join(current_versions, [key, "_state"], "left_anti")
    new_versions = _build_scd2_versions(
        changes, dimension, run_ts, lit(None).cast("timestamp_ntz")
    )
    return existing_versions.unionByName(new_versions).select(history.columns)


def snapshot(
    table: Table, staged: DataFrame, dimension: Dimension, run_time: datetime
) -> int:
    """Merge the latest attributes into an SCD2 table, reading and rewriting only open versions.

    Returns the number of versions closed.
    """
    open_folders = table.folders([OPEN])
    updates = get_latest_attributes(staged, dimension)
    new_folders = table.write(
        merge_scd2_snapshot(table.read(open_folders), updates, dimension, run_time)
    )
    table.publish(new_folders, retired=open_folders)
    closed_folders = [
        folder for folder in new_folders if partition_of(folder) == CLOSED
    ]
    return table.read(closed_folders).count() if closed_folders else 0


def rebuild_scd2_history(
    staged: DataFrame, dimension: Dimension, period: timedelta = SNAPSHOT_PERIOD
) -> DataFrame:
    """Rebuild the SCD2 history as if a snapshot had run after every ``period`` of event time.

    Events are reduced to one row per key and snapshot before window functions are applied, so the
    number of snapshots bounds the rows per key, regardless of its event count.
    """
    attributes = _select_dimension_attributes(staged, dimension).withColumn(
        "_run", period_end(col("event_time"), period)
    )
    key_window = Window.partitionBy(dimension.key).orderBy("_run")
    changes = (
        latest_per_key(attributes, [dimension.key, "_run"], EVENT_ORDER)
        .withColumn("_before", lag(dimension.state()).over(key_window))
        .filter(~dimension.state().eqNullSafe(col("_before")))
    )
    versions = _build_scd2_versions(
        changes, dimension, col("_run"), lead("_run").over(key_window)
    )
    return versions.drop("_run", "_before", *EVENT_ORDER)
