"""Ranking of the most common session paths.

A path is a session's ordered actions with consecutive duplicates collapsed. Collecting a session's
events is cheap unless it belongs to a crawler or its ID is shared by many clients. For these long
sessions, the path length is computed first, and the path is built only if it can affect the ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    length,
    lit,
    sort_array,
    struct,
)

from aisleflow.analytics.sessions import aggregate_sessions, with_adjacent_events
from aisleflow.functions.events import EVENT_ORDER, event_order_struct, timeline_bucket
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ranking import top_per_key
from aisleflow.sources.scratch import materialize

LONG_SESSION_EVENTS = 10_000
PATH_SEPARATOR = ">"


def _collect_sorted(struct_col: Column, field: str) -> Column:
    return sort_array(collect_list(struct_col))[field]


def _sum_sessions(paths: DataFrame, *group_cols: str) -> DataFrame:
    return paths.groupBy("utm_source", *group_cols).agg(
        F.sum("sessions").alias("sessions")
    )


def _rank_paths(paths: DataFrame, top_n: int) -> DataFrame:
    return top_per_key(
        paths, ["utm_source"], [desc("sessions"), "path"], top_n, "path_rank"
    )


def _count_short_session_paths(events: DataFrame) -> DataFrame:
    """Count sessions per source and path. The input must contain only short sessions."""
    event_names = _collect_sorted(event_order_struct("event_name"), "event_name").alias(
        "names"
    )
    steps = F.filter(
        "names", lambda name, index: ~name.eqNullSafe(get("names", index - 1))
    )
    return (
        aggregate_sessions(events, ["utm_source"], event_names)
        .groupBy("utm_source", array_join(steps, PATH_SEPARATOR).alias("path"))
        .agg(count("*").alias("sessions"))
    )


def _count_long_session_paths(
    events: DataFrame, short_paths: DataFrame, top_n: int
) -> DataFrame:
    """Count long sessions per source and path, leaving the path null if it cannot reach the top N.

    Equal paths have equal lengths, so a path's session count is at most the number of long sessions
    with that path length plus the highest count of any short-session path of that length. A path is
    pruned if this upper bound is below the count of the Nth-ranked short-session path.
    """
    steps = materialize(
        with_adjacent_events(events, "event_name", keep=events.columns)
        .filter(~col("event_name").eqNullSafe(col("previous.event_name")))
        .select(events.columns)
    )
    path_length = (F.sum(length("event_name") + 1) - 1).alias("length")
    sessions = aggregate_sessions(steps, ["utm_source"], path_length).withColumn(
        "sessions", lit(1)
    )
    max_short_counts = short_paths.groupBy("utm_source", length("path")).agg(
        F.max("sessions")
    )
    upper_bounds = _sum_sessions(
        _sum_sessions(sessions, "length").union(max_short_counts), "length"
    )
    cutoff_paths = _rank_paths(short_paths, top_n).filter(col("path_rank") == top_n)
    thresholds = cutoff_paths.select("utm_source", col("sessions").alias("needed"))
    candidate_lengths = skew_join(
        upper_bounds, thresholds, ["utm_source"], "left"
    ).filter(col("sessions") >= coalesce("needed", lit(0)))
    candidate_sessions = skew_join(
        sessions, candidate_lengths, ["utm_source", "length"], "left_semi"
    )
    path_segment = array_join(
        _collect_sorted(event_order_struct("event_name"), "event_name"), PATH_SEPARATOR
    )
    candidate_paths = (
        skew_join(steps, candidate_sessions, ["session_id"], "left_semi")
        .groupBy("session_id", timeline_bucket().alias("block"))
        .agg(path_segment.alias("piece"))
        .groupBy("session_id")
        .agg(
            array_join(
                _collect_sorted(struct("block", "piece"), "piece"), PATH_SEPARATOR
            ).alias("path")
        )
    )
    return _sum_sessions(sessions.join(candidate_paths, "session_id", "left"), "path")


def get_top_paths(
    events: DataFrame, top_n: int = 20, long_session: int = LONG_SESSION_EVENTS
) -> DataFrame:
    """Return the ``top_n`` most common paths per source, with their share of its sessions."""
    events = materialize(
        events.select("session_id", *EVENT_ORDER, "event_name", "utm_source")
    )
    session_sizes = events.groupBy("session_id").count()
    long_session_ids = materialize(session_sizes.filter(col("count") > long_session))
    paths = materialize(
        _count_short_session_paths(
            skew_join(events, long_session_ids, ["session_id"], "left_anti")
        )
    )
    if not long_session_ids.isEmpty():
        long_session_events = skew_join(
            events, long_session_ids, ["session_id"], "left_semi"
        )
        paths = materialize(
            _sum_sessions(
                paths.union(
                    _count_long_session_paths(long_session_events, paths, top_n)
                ),
                "path",
            )
        )
    totals = _sum_sessions(paths).withColumnRenamed("sessions", "total")
    share = (col("sessions") / col("total")).alias("share")
    ranked = _rank_paths(paths.filter(col("path").isNotNull()), top_n)
    return skew_join(ranked, totals, ["utm_source"]).select(
        "utm_source", "path_rank", "path", "sessions", share
    )
