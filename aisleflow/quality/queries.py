"""Queries that run data quality checks and audits against a dataset directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aisleflow.functions.events import is_valid
from aisleflow.quality import audits, feed
from aisleflow.quality.checks import (
    Relationship,
    Satisfies,
    Unique,
    find_column_violations,
)
from aisleflow.quality.suite import DELIVERY_CHECKS
from aisleflow.sources.dataset import read_table
from aisleflow.warehouse.dimensions import (
    USERS,
    get_latest_attributes,
    get_current_versions,
)
from aisleflow.warehouse.facts import purchase_facts
from aisleflow.warehouse.inputs import (
    EXPORTS,
    deliveries,
    read_staged_actions,
    read_staged_events,
)


def check_not_null(spark: SparkSession, dataset: str) -> DataFrame:
    """Return raw deliveries with a null in a checked column, to trace failures to their source."""
    return find_column_violations(deliveries(spark, dataset), DELIVERY_CHECKS).select(
        "log_offset", "column_name", "event_id", "event_name"
    )


def check_unique(spark: SparkSession, dataset: str) -> DataFrame:
    """Find redelivered events, duplicate transaction IDs and clients shared by current users."""
    tables = {
        "shop_events": deliveries(spark, dataset),
        "loaded_purchases": read_table(spark, dataset, "loaded_purchases"),
        "user_versions": get_current_versions(
            read_table(spark, dataset, "user_versions")
        ),
    }
    checks = [
        Unique("shop_events", "event_id"),
        Unique("loaded_purchases", "transaction_id"),
        Unique("user_versions", "client_id"),
    ]
    duplicate_dfs = [
        check.offenders(tables).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            "*",
        )
        for check in checks
    ]
    return reduce(DataFrame.union, duplicate_dfs)


def check_relationship(spark: SparkSession, dataset: str) -> DataFrame:
    """Return purchases whose product is missing from the stored product history."""
    tables = {
        "purchases": purchase_facts(read_staged_events(spark, dataset)),
        "products": read_table(spark, dataset, "product_versions"),
    }
    orphans = Relationship(
        "purchases", "product_id", "products", "product_id"
    ).offenders(tables)
    return orphans.select(
        "event_id", "session_id", "product_id", "transaction_id", "event_time"
    )


def check_expression(
    spark: SparkSession, dataset: str, rule: str = "price >= 0"
) -> DataFrame:
    """Return deliveries that violate a SQL rule (by default, those with a negative price)."""
    tables = {"shop_events": deliveries(spark, dataset)}
    violations = Satisfies("shop_events", "price", rule).offenders(tables)
    return violations.select(
        "log_offset", "event_id", "product_id", "category", "price"
    )


def monitor_ingest_health(spark: SparkSession, dataset: str) -> DataFrame:
    """Report hourly ingestion metrics: dead letters by cause, and redeliveries."""
    return feed.summarize_ingest_health(deliveries(spark, dataset))


def monitor_schema_versions(spark: SparkSession, dataset: str) -> DataFrame:
    """Count daily frames by writer schema and outcome, to show when a schema can be retired."""
    frames = read_table(spark, dataset, "wire_frames")
    return feed.summarize_schema_usage(
        frames, read_table(spark, dataset, "wire_schemas")
    )


def profile_payload_fields(spark: SparkSession, dataset: str) -> DataFrame:
    """Profile the field names and JSON types producers send, including those not in the schema."""
    return feed.summarize_field_usage(read_table(spark, dataset, "producer_payloads"))


def detect_delivery_stalls(spark: SparkSession, dataset: str) -> DataFrame:
    """Find intervals in which most deliveries of an event type arrived late."""
    return feed.find_delivery_stalls(deliveries(spark, dataset))


def audit_client_clocks(spark: SparkSession, dataset: str) -> DataFrame:
    """Find clients whose clocks run ahead (advancing the watermark) or were reset."""
    return feed.detect_clock_skew(deliveries(spark, dataset))


def audit_label_variants(spark: SparkSession, dataset: str) -> DataFrame:
    """Find spelling variants in categorical columns, each with its most common spelling."""
    columns = ["utm_source", "device_category", "os_browser", "category", "event_name"]
    return feed.find_label_variants(deliveries(spark, dataset), columns)


def audit_funnel_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Report sessions that the funnel omits, reattributes or overcounts, per traffic source."""
    staged = read_staged_actions(spark, dataset)
    return audits.measure_funnel_coverage(staged, get_latest_attributes(staged, USERS))


def reconcile_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Break down daily revenue differences between raw deliveries and the purchase facts."""
    return audits.compute_revenue_reconciliation(
        deliveries(spark, dataset).filter(is_valid())
    )


def audit_watermark_lateness(spark: SparkSession, dataset: str) -> DataFrame:
    """Measure revenue dropped by a per-record watermark at 20 seconds and other delays."""
    return audits.measure_watermark_lateness(deliveries(spark, dataset))


def audit_incremental_loss(spark: SparkSession, dataset: str) -> DataFrame:
    """Find events that arrive behind the high-water mark, so half-hourly loads never load them."""
    return audits.find_skipped_events(deliveries(spark, dataset))


def audit_history_intervals(spark: SparkSession, dataset: str) -> DataFrame:
    """Find gaps, overlaps and keys with no current version in the user and product SCD tables."""

    def find_issues(table_name: str, key: str) -> DataFrame:
        issues = audits.find_history_issues(
            read_table(spark, dataset, EXPORTS[table_name]), key
        )
        return issues.select(lit(table_name).alias("table_name"), "*")

    return find_issues("dim_user", "user_id").union(
        find_issues("dim_products", "product_id")
    )
