"""Warehouse table definitions."""

from pyspark.sql import DataFrame, SparkSession

from aisleflow import schema
from aisleflow.sources.files import HIGH_COMPRESSION_CODEC
from aisleflow.sources.table import Table
from aisleflow.warehouse.dimensions import OPEN, VERSION_STATE

# The business key and timestamp column of each dimension and fact table.
TABLE_KEYS = {
    "dim_products": ("product_id", "valid_from"),
    "dim_user": ("user_id", "valid_from"),
    "fact_events": ("event_id", "event_time"),
    "fact_purchases": ("event_id", "event_time"),
}

_PARTITION_BY_STATE = {"partition_by": "state", "partition_from": VERSION_STATE}
_PARTITION_BY_DATE = {
    "partition_by": "event_date",
    "partition_from": "cast(event_time as date)",
}


class Warehouse:
    """The tables under one warehouse root. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name, table_schema, **partition_options):
            return Table(
                spark,
                f"{root}/{name}",
                table_schema,
                compression=HIGH_COMPRESSION_CODEC,
                **partition_options,
            )

        self.spark, self.root = spark, root
        self.newest_copies = make_table(
            "newest_copies", schema.LATEST_EVENTS, partition_by="event_date"
        )
        self.dim_products = make_table(
            "dim_products", schema.PRODUCT_HISTORY, **_PARTITION_BY_STATE
        )
        self.dim_user = make_table(
            "dim_user", schema.USER_HISTORY, **_PARTITION_BY_STATE
        )
        self.fact_events = make_table(
            "fact_events", schema.EVENT_FACTS, **_PARTITION_BY_DATE
        )
        self.fact_purchases = make_table(
            "fact_purchases", schema.PURCHASE_FACTS, **_PARTITION_BY_DATE
        )
        self.funnel = make_table("mart_conversion_funnel", schema.FUNNEL)
        self.check_results = make_table("check_results", schema.CHECK_RESULTS)

    def models(self) -> dict[str, Table]:
        """Return the model tables, keyed by the names used in data quality checks and SQL."""
        return {
            "dim_products": self.dim_products,
            "dim_user": self.dim_user,
            "fact_events": self.fact_events,
            "fact_purchases": self.fact_purchases,
            "mart_conversion_funnel": self.funnel,
        }

    def tables(self) -> list[Table]:
        """Return all tables in the warehouse."""
        return [self.newest_copies, *self.models().values(), self.check_results]

    def current_users(self) -> DataFrame:
        """Return the current SCD2 version of each user."""
        return self.dim_user.read(self.dim_user.folders([OPEN]))
