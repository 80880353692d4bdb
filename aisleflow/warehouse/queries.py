"""Queries that run the warehouse models on a dataset folder and write to a new workspace."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from aisleflow.functions.events import PURCHASE, is_action
from aisleflow.sources.dataset import read_table
from aisleflow.sources.lake import to_clean_rows
from aisleflow.warehouse import dimensions, facts, funnel, staging
from aisleflow.warehouse.dimensions import PRODUCTS, USERS
from aisleflow.warehouse.inputs import (
    deliveries,
    create_empty_lake,
    create_empty_warehouse,
    restored_warehouse,
    read_staged_actions,
    read_staged_events,
    read_staged_events_low_shuffle,
    read_valid_deliveries,
)

# The first refresh after the dataset's last delivery.
RUN_TIME = datetime(2025, 4, 7)


def stage_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Keep the latest record per event in the clean lake and register the ``stg_events`` view."""
    clean_table = create_empty_lake(spark).clean
    clean_table.load(to_clean_rows(deliveries(spark, dataset)))
    return staging.register_view(staging.stage_events(clean_table.read()), "stg_events")


def stage_revenue(spark: SparkSession, dataset: str) -> DataFrame:
    """Register the lake's revenue windows with a non-null user as ``stg_total_revenue``."""
    revenue_table = create_empty_lake(spark).revenue
    revenue_table.append(read_table(spark, dataset, "revenue_archive"))
    revenue_df = revenue_table.read().withColumn(
        "total_revenue", col("total_revenue").cast("float")
    )
    return staging.register_view(staging.stage_revenue(revenue_df), "stg_total_revenue")


def latest_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the category and price from each product's latest event."""
    return dimensions.get_latest_attributes(
        read_staged_events(spark, dataset), PRODUCTS
    )


def latest_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the client, IP address, device, browser and source from each user's latest event."""
    return dimensions.get_latest_attributes(read_staged_actions(spark, dataset), USERS)


def snapshot_products(spark: SparkSession, dataset: str) -> DataFrame:
    """Snapshot product category and price, and return the updated SCD2 history."""
    history = restored_warehouse(spark, dataset, "dim_products").dim_products
    dimensions.snapshot(history, read_staged_events(spark, dataset), PRODUCTS, RUN_TIME)
    return history.read()


def snapshot_users(spark: SparkSession, dataset: str) -> DataFrame:
    """Snapshot user client, IP address, device, browser and source, and return the SCD2 history."""
    history = restored_warehouse(spark, dataset, "dim_user").dim_user
    dimensions.snapshot(history, read_staged_actions(spark, dataset), USERS, RUN_TIME)
    return history.read()


def backfill_product_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the product SCD2 history as if snapshots had run every 30 minutes."""
    history = create_empty_warehouse(spark).dim_products
    history.overwrite(
        dimensions.rebuild_scd2_history(read_staged_events(spark, dataset), PRODUCTS)
    )
    return history.read().select(
        PRODUCTS.key, *PRODUCTS.traits, "valid_from", "valid_to"
    )


def backfill_user_history(spark: SparkSession, dataset: str) -> DataFrame:
    """Rebuild the user SCD2 history as if snapshots had run every 30 minutes."""
    history = create_empty_warehouse(spark).dim_user
    history.overwrite(
        dimensions.rebuild_scd2_history(read_staged_actions(spark, dataset), USERS)
    )
    return history.read().select(USERS.key, *USERS.traits, "valid_from", "valid_to")


def load_fact_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally load events past the event fact table's high-water mark and return it."""
    table = restored_warehouse(spark, dataset, "fact_events").fact_events
    facts.load_events(table, read_valid_deliveries(spark, dataset))
    return table.read()


def load_fact_purchases(spark: SparkSession, dataset: str) -> DataFrame:
    """Incrementally load the purchase fact table from its own high-water mark and return it."""
    table = restored_warehouse(spark, dataset, "fact_purchases").fact_purchases
    facts.load_purchases(table, read_valid_deliveries(spark, dataset))
    return table.read()


def upsert_late_facts(spark: SparkSession, dataset: str) -> DataFrame:
    """Upsert late events by key and return all fact rows, marked added, replaced or kept."""
    table = restored_warehouse(spark, dataset, "fact_events").fact_events
    staged_df = read_staged_events_low_shuffle(spark, dataset, staging.ACTION_FIELDS)
    outcomes_df = facts.reconcile_facts(
        table, facts.event_facts(staged_df), arranged=True
    )
    return (
        table.read()
        .join(outcomes_df, "event_id", "left")
        .select(*table.schema.names, coalesce("outcome", lit("kept")).alias("outcome"))
    )


def high_water_marks(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each fact table's high-water mark and how many staged rows it would load or skip."""
    staged_df = read_staged_actions(spark, dataset)

    def preview_load(
        table_name: str, export_name: str, source_df: DataFrame
    ) -> DataFrame:
        target_df = read_table(spark, dataset, export_name)
        return facts.preview_incremental_load(target_df, source_df).select(
            lit(table_name).alias("table_name"), "*"
        )

    return preview_load("fact_events", "loaded_events", staged_df).union(
        preview_load(
            "fact_purchases", "loaded_purchases", staged_df.filter(is_action(PURCHASE))
        )
    )


def attribute_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Attribute each stored event to the UTM source of every current user with its client ID."""
    users_df = dimensions.get_current_versions(
        read_table(spark, dataset, "user_versions")
    ).select(
        "client_id", "scd_id", col("user_id").alias("current_user_id"), "utm_source"
    )
    return funnel.join_users_by_client(
        read_table(spark, dataset, "loaded_events"), users_df
    ).select(
        "event_id",
        "scd_id",
        "session_id",
        "client_id",
        "event_time",
        "event_name",
        "current_user_id",
        "utm_source",
    )


def conversion_funnel(spark: SparkSession, dataset: str) -> DataFrame:
    """Write and return session counts per source: total, viewed, added to cart and purchased."""
    staged_df = read_staged_actions(spark, dataset)
    table = create_empty_warehouse(spark).funnel
    table.overwrite(
        funnel.conversion_funnel(
            staged_df, dimensions.get_latest_attributes(staged_df, USERS)
        )
    )
    return table.read()
