"""Dead-letter repair and replay. Idempotent and safe to run concurrently with ingestion."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from aisleflow.functions.clock import floor_millis
from aisleflow.functions.events import (
    ADD_TO_CART,
    TIMELINE_BUCKET_WIDTH,
    is_action,
    is_valid,
)
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ordered import running_max, with_running
from aisleflow.sources.lake import Lake, to_clean_rows
from aisleflow.sources.scratch import materialize
from aisleflow.sources.table import partition_of


def _find_last_clean_rows(
    dead_letters: DataFrame, clean_events: DataFrame
) -> DataFrame:
    """Return the session's latest clean row as of each dead letter's timestamp, in ``donor``."""
    event_ts = col("event_timestamp")
    dead_letter_keys = dead_letters.select(
        "session_id", event_ts, lit(True).alias("gap")
    ).dropna()
    candidates = clean_events.filter(~col("replayed")).select(
        "session_id",
        event_ts,
        struct(event_ts, "log_offset", "user_id", "cart_total").alias("row"),
    )
    timeline = (
        skew_join(
            candidates,
            dead_letter_keys.select("session_id").distinct(),
            ["session_id"],
            "left_semi",
        )
        .unionByName(dead_letter_keys, allowMissingColumns=True)
        .groupBy("session_id", event_ts)
        .agg(F.max("row").alias("row"), F.max("gap").alias("gap"))
    )
    forward_filled = with_running(
        timeline,
        key=["session_id"],
        order=["event_timestamp"],
        block=floor_millis(event_ts, TIMELINE_BUCKET_WIDTH),
        donor=running_max(col("row")),
    )
    return forward_filled.filter("gap").select("session_id", event_ts, "donor")


def repair_dead_letters(dead_letters: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Forward-fill each dead letter's null user and cart total from its session's last clean row.

    The cart total is not filled for ``add_to_cart`` events, since they change the cart. Replayed
    rows are never used as a source. ``outcome`` is ``already_clean`` if the event has a clean copy,
    otherwise ``repaired`` if the row is now valid, otherwise ``unrepaired``.
    """
    clean_ids = (
        skew_join(
            clean_events,
            dead_letters.select("event_id").distinct(),
            ["event_id"],
            "left_semi",
        )
        .select("event_id", lit(True).alias("has_clean_copy"))
        .distinct()
    )
    join_keys = ["session_id", "event_timestamp"]
    enriched = skew_join(
        dead_letters,
        _find_last_clean_rows(dead_letters, clean_events),
        join_keys,
        "left",
    )
    fallback_cart_total = when(~is_action(ADD_TO_CART), col("donor.cart_total"))
    outcome = (
        when(col("has_clean_copy"), "already_clean")
        .when(is_valid(), "repaired")
        .otherwise("unrepaired")
    )
    return (
        skew_join(enriched, clean_ids, ["event_id"], "left")
        .withColumn("user_id", coalesce("user_id", "donor.user_id"))
        .withColumn("cart_total", coalesce("cart_total", fallback_cart_total))
        .select(*dead_letters.columns, outcome.alias("outcome"))
    )


def replay_dead_letters(lake: Lake) -> DataFrame:
    """Move repairable dead letters to the clean lake, and return every dead letter's outcome.

    The clean lake is written first. If the job fails after that, the next replay finds those
    events already clean, so no row is lost or duplicated.
    """
    return prepare_replay(lake)()


def prepare_replay(lake: Lake) -> Callable[[], DataFrame]:
    """Stage the repaired rows for :func:`replay_dead_letters` and return a commit callback."""
    folders = lake.dead_letters.folders()
    outcomes = materialize(
        repair_dead_letters(lake.dead_letters.read(folders), lake.clean.read())
    )
    repaired = outcomes.filter(col("outcome") == "repaired")
    staged_folders = lake.clean.write(
        to_clean_rows(repaired).withColumn("replayed", lit(True))
    )

    def commit() -> DataFrame:
        if staged_folders:
            lake.clean.publish(staged_folders)
            affected_dates = {partition_of(folder) for folder in staged_folders}
            stale_folders = [
                folder for folder in folders if partition_of(folder) in affected_dates
            ]
            dead_letters = lake.dead_letters.read(stale_folders)
            join_keys = ["log_offset", "event_id"]
            lake.dead_letters.replace(
                stale_folders, skew_join(dead_letters, repaired, join_keys, "left_anti")
            )
        return outcomes

    return commit
