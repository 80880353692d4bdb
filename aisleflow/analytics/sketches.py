"""Approximate aggregations using mergeable sketches, which keep shuffle size per task fixed."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aisleflow.functions.clock import week_start
from aisleflow.functions.events import delivery_delay, event_time, is_action
from aisleflow.schema import BYTES, DATE, TEXT, record
from aisleflow.warehouse.funnel import (
    FUNNEL_STEPS,
    join_users_by_client,
    get_client_sources,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

# Number of tasks that partially merge the frequent-items sketches before the final merge.
MERGE_TASKS = 256

DAILY_REACH_SCHEMA = record(
    event_date=DATE, utm_source=TEXT, users=BYTES, sessions=BYTES
)


def _build_hll_sketch(id_col: str, where: Column | None = None) -> Column:
    """Aggregate non-null ids into an HLL sketch. Ids are hashed because it skips empty strings."""
    condition = (
        col(id_col).isNotNull() if where is None else col(id_col).isNotNull() & where
    )
    return hll_sketch_agg(when(condition, xxhash64(id_col)), HLL_PRECISION)


def estimate_funnel(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the conversion funnel with approximate distinct session counts."""
    sketches = {"total_sessions": _build_hll_sketch("session_id")} | {
        step: _build_hll_sketch("session_id", is_action(action))
        for step, action in FUNNEL_STEPS.items()
    }
    estimates = [
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    ]
    actions = events.select("client_id", "session_id", "event_name")
    return (
        join_users_by_client(actions, get_client_sources(users))
        .groupBy("utm_source")
        .agg(*estimates)
    )


def build_daily_reach_sketches(clean_events: DataFrame) -> DataFrame:
    """Build HLL sketches of users and sessions per date and source, compact enough to store."""
    return clean_events.groupBy(
        event_time().cast("date").alias("event_date"), "utm_source"
    ).agg(
        _build_hll_sketch("user_id").alias("users"),
        _build_hll_sketch("session_id").alias("sessions"),
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per week and source by merging the daily sketches."""
    return sketches.groupBy(
        week_start(col("event_date")).alias("week_start"), "utm_source"
    ).agg(
        size(collect_set("event_date")).alias("active_days"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users"),
        hll_sketch_estimate(hll_union_agg("sessions")).alias("sessions"),
    )


def estimate_delay_quantiles(
    deliveries: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate quantiles of the delivery delay per arrival date and device."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "delay", list(quantiles.values()), ceil(1 / rank_error)
    )
    return (
        deliveries.withColumn("delay", delivery_delay())
        .groupBy(
            col("arrived_at").cast("date").alias("arrival_date"), "device_category"
        )
        .agg(
            count("*").alias("deliveries"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
            F.max("delay").alias("max_ms"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the frequent non-null values of string columns in a single scan.

    The count error is less than ``error`` times the total row count. Every value with a relative
    frequency of at least ``support`` is returned, and none below ``support - 2 * error``.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the rows.
    max_tracked = lit(ceil(3.5 / error))
    k = lit(ceil(1 / (support - 2 * error)) + 1)

    def estimate_top_k(col_name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(col_name), max_tracked)
        values = call_function("approx_top_k_estimate", merged, k)
        return struct(lit(col_name).alias("column_name"), values.alias("values"))

    sketches = [
        call_function("approx_top_k_accumulate", c, max_tracked).alias(c)
        for c in columns
    ]
    return (
        df.groupBy((spark_partition_id() % MERGE_TASKS).alias("merger"))
        .agg(count("*").alias("rows"), *sketches)
        .groupBy(lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            array(*map(estimate_top_k, columns)).alias("tops"),
        )
        .select("rows", inline("tops"))
        .select("rows", "column_name", inline("values"))
        .filter(
            col("item").isNotNull() & (col("count") >= (support - error) * col("rows"))
        )
        .selectExpr("column_name", "item AS key_value", "count AS estimated_rows")
    )
