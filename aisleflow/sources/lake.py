"""Lake tables written by the ingest job, and the rules that route deliveries to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from aisleflow import schema
from aisleflow.functions.clock import date_key
from aisleflow.functions.events import event_time, is_valid
from aisleflow.functions.money import amount, cents
from aisleflow.sources.table import MAX_FILE_ROWS, Table, partition_of


class Lake:
    """The tables under one lake root, with at most ``max_file_rows`` rows per file."""

    def __init__(
        self, spark: SparkSession, root: str, max_file_rows: int = MAX_FILE_ROWS
    ):
        def make_table(name, table_schema, partition_by=None, **options):
            path = f"{root}/{name}"
            return Table(
                spark,
                path,
                table_schema,
                partition_by,
                max_file_rows=max_file_rows,
                **options,
            )

        self.spark = spark
        # Most of the topic lands here, roughly in date order, so skip the shuffle on write.
        # Compaction merges the small files created by late-arriving rows.
        self.clean = make_table(
            "clean", schema.CLEAN_LAKE, "event_date", rebalance=False
        )
        self.dead_letters = make_table(
            "dead_letter", schema.DEAD_LETTER_LAKE, "event_date"
        )
        self.revenue = make_table("revenue", schema.REVENUE_LAKE, "event_date")
        self.late_purchases = make_table("late_purchases", schema.LATE_PURCHASES)
        self.rejected_payloads = make_table(
            "rejected_payloads", schema.REJECTED_PAYLOADS
        )
        self.rejected_frames = make_table("rejected_frames", schema.REJECTED_FRAMES)

    def tables(self) -> list[Table]:
        """Return all tables in the lake."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def totals(self) -> DataFrame:
        """Return the row count and total amount by lake and event date."""

        def read_amounts(name: str, table: Table, column: str) -> DataFrame:
            lake = lit(name).alias("lake")
            return table.read().select(lake, "event_date", cents(column).alias("cents"))

        return (
            read_amounts("clean", self.clean, "cart_total")
            .union(read_amounts("dead_letter", self.dead_letters, "cart_total"))
            .union(read_amounts("revenue", self.revenue, "total_revenue"))
            .groupBy("lake", "event_date")
            .agg(count("*").alias("row_count"), amount(F.sum("cents")).alias("amount"))
        )


def to_clean_rows(deliveries: DataFrame) -> DataFrame:
    """Convert valid deliveries to the clean lake schema, without deduplicating."""
    return (
        deliveries.filter(is_valid())
        .withColumns({"ts": event_time(), "replayed": lit(False)})
        .withColumn("event_date", date_key(col("ts")))
        .select(schema.CLEAN_LAKE.names)
    )


def to_dead_letter_rows(deliveries: DataFrame) -> DataFrame:
    """Convert invalid deliveries to the dead-letter lake schema."""
    return (
        deliveries.filter(~is_valid())
        .withColumn("event_date", date_key(event_time()))
        .select(schema.DEAD_LETTER_LAKE.names)
    )


def read_dates(table: Table, start_date: date, end_date: date = date.max) -> DataFrame:
    """Read an inclusive date range, pruning other partitions before any files are listed."""
    folder_dates = {folder: partition_of(folder) or "" for folder in table.folders()}
    return table.read(
        [
            folder
            for folder, day in folder_dates.items()
            if str(start_date) <= day <= str(end_date)
        ]
    )
