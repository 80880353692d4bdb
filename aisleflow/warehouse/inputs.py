"""Build job inputs from a dataset's tables: staged events, a lake or a warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aisleflow.functions.events import is_valid
from aisleflow.schema import EVENT_FIELDS
from aisleflow.session import run_in_parallel
from aisleflow.sources.dataset import read_table
from aisleflow.sources.lake import Lake, to_clean_rows
from aisleflow.sources.scratch import new_workspace
from aisleflow.warehouse.staging import (
    ACTION_FIELDS,
    stage_events,
    stage_events_low_shuffle,
)
from aisleflow.warehouse.tables import Warehouse

# Maps each warehouse table to the dataset table that holds its export.
EXPORTS = {
    "dim_products": "product_versions",
    "dim_user": "user_versions",
    "fact_events": "loaded_events",
    "fact_purchases": "loaded_purchases",
}


def deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Read all deliveries from the dataset's event topic, including invalid ones."""
    return read_table(spark, dataset, "shop_events")


def read_valid_deliveries(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the deliveries that pass validation for the clean lake table."""
    return deliveries(spark, dataset).filter(is_valid())


def read_staged_events(spark: SparkSession, dataset: str) -> DataFrame:
    """Read and stage the dataset's valid events."""
    return stage_events(read_valid_deliveries(spark, dataset))


def read_staged_actions(spark: SparkSession, dataset: str) -> DataFrame:
    """Read and stage events, omitting the page and product fields to reduce cost."""
    return stage_events(read_valid_deliveries(spark, dataset), ACTION_FIELDS)


def read_staged_events_low_shuffle(
    spark: SparkSession, dataset: str, fields: Sequence[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Read and stage events in roughly arrival order, for jobs that write or sort them anyway."""
    return stage_events_low_shuffle(read_valid_deliveries(spark, dataset), fields)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared working directory."""
    return Lake(spark, new_workspace(spark, "lake"))


def filled_lake(spark: SparkSession, dataset: str) -> Lake:
    """Create a lake populated with the dataset's valid deliveries and revenue archive."""
    lake = create_empty_lake(spark)
    run_in_parallel(
        spark,
        partial(lake.clean.load, to_clean_rows(deliveries(spark, dataset))),
        partial(lake.revenue.append, read_table(spark, dataset, "revenue_archive")),
    )
    return lake


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared working directory."""
    return Warehouse(spark, new_workspace(spark, "warehouse"))


def restore(warehouse: Warehouse, dataset: str, *names: str) -> None:
    """Overwrite the named warehouse tables with the dataset's exports."""

    def restore_table(name: str) -> None:
        warehouse.models()[name].overwrite(
            read_table(warehouse.spark, dataset, EXPORTS[name])
        )

    run_in_parallel(warehouse.spark, *[partial(restore_table, name) for name in names])


def restored_warehouse(spark: SparkSession, dataset: str, *names: str) -> Warehouse:
    """Create a warehouse and restore the named tables from the dataset's exports."""
    warehouse = create_empty_warehouse(spark)
    restore(warehouse, dataset, *names)
    return warehouse
