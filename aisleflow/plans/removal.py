"""Hard-delete rows to fulfill user erasure requests and enforce retention.

Only folders with affected rows are rewritten, and each table is updated atomically, so an
interrupted job is safe to rerun. Replaced folders are deleted only if the same run wrote them.
Deletion is complete once storage has expired the rest, listed by :func:`find_orphaned_folders`.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from aisleflow.functions.clock import DAY, timestamp_literal
from aisleflow.functions.events import event_time
from aisleflow.operators.joins import skew_join
from aisleflow.session import run_in_parallel
from aisleflow.sources.lake import Lake
from aisleflow.sources.scratch import materialize
from aisleflow.sources.table import Table
from aisleflow.warehouse.tables import Warehouse

Selection = Callable[[DataFrame], DataFrame]


def _delete_rows(
    table: Table, delete_filter: Selection, keep_filter: Selection
) -> None:
    """Rewrite the folders that contain rows to delete.

    This also resets a derived table's record of processed inputs, because a deleted row may have
    superseded another row.
    """
    if folders := table.holding(delete_filter):
        table.publish(
            table.write(keep_filter(table.read(folders))), retired=folders, absorbed=[]
        )
    table.discard_own_replaced()


def find_orphaned_folders(tables: Iterable[Table]) -> list[str]:
    """List the folders that their table does not reference. These may still hold deleted rows."""
    return [
        f"{table.path}/{folder}"
        for table in tables
        for folder in table.unused_folders()
    ]


def _delete_by_keys(table: Table, keys: DataFrame, **derived: Column) -> None:
    """Delete the rows that match ``keys``, joining on stored or derived columns."""

    def join_with_keys(how: str, df: DataFrame) -> DataFrame:
        return skew_join(df.withColumns(derived), keys, keys.columns, how)

    _delete_rows(
        table,
        partial(join_with_keys, "left_semi"),
        partial(join_with_keys, "left_anti"),
    )


def get_users_to_erase(requests: DataFrame, run_time: datetime) -> DataFrame:
    """Return each distinct ``user_id`` with an erasure request before ``run_time``."""
    is_eligible = (col("requested_at") < timestamp_literal(run_time)) & (
        col("user_id") != ""
    )
    return requests.filter(is_eligible).select("user_id").distinct()


def erase(lake: Lake, warehouse: Warehouse, users: DataFrame) -> None:
    """Delete all rows for the given users, plus their sessions' dead letters with no user ID.

    Dead letters are deleted first, because the clean rows are needed to identify those sessions.
    Quarantined (undecodable) messages, exports and streaming state are not covered. Run this job
    between refreshes, and again after a rollback or a topic replay.
    """
    users = materialize(users.select("user_id").dropna())
    clean_df, dead_letters_df = (
        table.read().select("user_id", "session_id")
        for table in (lake.clean, lake.dead_letters)
    )
    sessions_df = (
        skew_join(clean_df.union(dead_letters_df), users, ["user_id"], "left_semi")
        .filter(col("session_id") != "")
        .select(col("session_id").alias("unowned_session"))
        .distinct()
    )
    delete_keys_df = materialize(
        users.unionByName(sessions_df, allowMissingColumns=True)
    )
    anonymous_session_id = when(col("user_id").isNull(), col("session_id"))
    _delete_by_keys(
        lake.dead_letters, delete_keys_df, unowned_session=anonymous_session_id
    )
    remaining_tables = [
        table
        for table in lake.tables() + warehouse.tables()
        if "user_id" in table.schema.names and table is not lake.dead_letters
    ]
    run_in_parallel(
        lake.spark,
        *[partial(_delete_by_keys, table, users) for table in remaining_tables],
    )


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds at which rows are due for infrequent-access storage, archival and deletion."""

    infrequent: timedelta = 30 * DAY
    archive: timedelta = 90 * DAY
    expired: timedelta = 750 * DAY

    def __post_init__(self):
        if not timedelta() <= self.infrequent <= self.archive <= self.expired:
            raise ValueError("The ages of a lifecycle must ascend from zero")

    def tier(self, stored_at_column: str, run_time: datetime) -> Column:
        """Return a row's storage tier at ``run_time``, or ``standard`` if its timestamp is null."""
        tier_cases = [
            when(
                col(stored_at_column)
                <= timestamp_literal(run_time - getattr(self, name)),
                name,
            )
            for name in ("expired", "archive", "infrequent")
        ]
        return coalesce(*tier_cases, lit("standard"))


def apply_retention(
    lake: Lake, run_time: datetime, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Delete expired rows from the clean, dead-letter and revenue lakes.

    Age is measured from when a row was stored, so late and misdated events get the full retention
    period. Rows already staged in the warehouse are not deleted.

    Returns ``row_count`` and ``rows_left`` by ``lake``, ``event_date`` and ``tier``.
    """

    def expire_rows(
        name: str, table: Table, event_timestamp: Column, stored_at_column: str
    ) -> DataFrame:
        tier = policy.tier(stored_at_column, run_time)
        event_date = event_timestamp.cast("date").alias("event_date")

        def count_by_date_and_tier(alias: str) -> DataFrame:
            grouped = table.read().groupBy(event_date, tier.alias("tier"))
            return materialize(grouped.agg(count("*").alias(alias)))

        before_df = count_by_date_and_tier("row_count")
        is_expired = tier == "expired"
        _delete_rows(
            table, lambda df: df.filter(is_expired), lambda df: df.filter(~is_expired)
        )
        comparison_df = skew_join(
            before_df,
            count_by_date_and_tier("rows_left"),
            ["event_date", "tier"],
            "left",
        )
        return comparison_df.fillna(0, ["rows_left"]).select(
            lit(name).alias("lake"), "*"
        )

    reports = run_in_parallel(
        lake.spark,
        partial(expire_rows, "clean", lake.clean, event_time(), "arrived_at"),
        partial(
            expire_rows, "dead_letter", lake.dead_letters, event_time(), "arrived_at"
        ),
        partial(
            expire_rows, "revenue", lake.revenue, col("window_start"), "window_end"
        ),
    )
    return reduce(DataFrame.union, reports)
