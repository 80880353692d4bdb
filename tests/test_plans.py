"""Test physical plan properties that matter at scale: scans, shuffles and skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    spark_partition_id,
)

from aisleflow.analytics.sessions import with_adjacent_events
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ordered import running_sum, with_neighbours, with_running
from aisleflow.operators.ranking import top_per_key
from aisleflow.quality.queries import check_expression
from aisleflow.session import settings
from aisleflow.warehouse.dimensions import USERS, get_latest_attributes
from aisleflow.warehouse.facts import filter_deliveries_after_watermark
from aisleflow.warehouse.funnel import conversion_funnel
from aisleflow.warehouse.inputs import read_staged_actions, read_valid_deliveries
from aisleflow.warehouse.staging import stage_purchases

NUM_ROWS = 30_000

# Lower the thresholds so Spark plans a few thousand rows as it would billions.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            "id", "nullif(if(id % 3 = 0, 0, id), 1) AS key"
        )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_quality_check_pushes_down_filter_and_prunes_columns(spark, data_root, plan_of):
    plan = plan_of(check_expression(spark, f"{data_root}/sf0.001"), "formatted")
    assert "LessThan(price,0.0)" in plan and "page_url" not in plan


def test_staging_partially_deduplicates_before_single_shuffle(
    spark, data_root, plan_of
):
    staged_df = read_staged_actions(spark, f"{data_root}/sf0.001")
    _, before_shuffle = plan_of(staged_df).split("Exchange")
    assert "partial_max" in before_shuffle
    formatted_plan = plan_of(staged_df, "formatted")
    assert "IsNotNull(user_id)" in formatted_plan and "page_url" not in formatted_plan


def test_funnel_scans_deliveries_once(spark, data_root, plan_of):
    staged_df = read_staged_actions(spark, f"{data_root}/sf0.001")
    funnel_df = conversion_funnel(staged_df, get_latest_attributes(staged_df, USERS))
    funnel_df.collect()
    assert plan_of(funnel_df).count("FileScan") == 1


def test_skew_join_splits_hot_key_when_joining_own_aggregate(hot, plan_of):
    joined_df = (
        skew_join(hot, hot.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_top_per_key_applies_partial_limit_before_shuffle(hot, plan_of):
    _, before_shuffle = plan_of(top_per_key(hot, ["key"], ["id"], 3, "place")).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize("operator", ["running", "neighbours"])
def test_ordered_operators_distribute_hot_key_across_partitions(hot, operator):
    args = (hot, ["key"], ["id"], floor(col("id") / 100))
    if operator == "running":
        result = with_running(*args, previous=running_sum(lit(1)))
    else:
        result = with_neighbours(*args, "id")
    partition_stats = (
        result.groupBy(spark_partition_id())
        .agg(count("*"), F.max("previous"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < NUM_ROWS / 6


def test_fact_load_pushes_watermark_filter_to_every_scan(spark, data_root, plan_of):
    deliveries_df = filter_deliveries_after_watermark(
        read_valid_deliveries(spark, f"{data_root}/sf0.001"), datetime(2025, 3, 20)
    )
    scans = re.findall(
        "PushedFilters: .*", plan_of(stage_purchases(deliveries_df), "formatted")
    )
    assert scans and all(
        "GreaterThan(event_timestamp,1742428800000)" in scan for scan in scans
    )


def test_events_with_same_session_and_timestamp_span_partitions(hot):
    events_df = hot.selectExpr(
        "string(key) AS session_id",
        "TIMESTAMP_NTZ '2025-01-01' AS event_time",
        "lpad(id, 5, '0') AS event_id",
    )
    result = with_adjacent_events(events_df, "event_id")
    in_order = expr("session_id = '0' AND int(previous.event_id) = int(event_id) - 3")
    partition_stats = (
        result.groupBy(spark_partition_id())
        .agg(count("*"), count_if(in_order))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < NUM_ROWS / 4
    assert (
        sum(in_order_count for _, _, in_order_count in partition_stats)
        == NUM_ROWS // 3 - 1
    )
