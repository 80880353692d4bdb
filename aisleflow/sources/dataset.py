"""Readers for a dataset: a directory of exported shop tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from aisleflow import schema
from aisleflow.sources.topic import read_file_topic

TABLES = {
    "shop_events": schema.DELIVERIES,
    "producer_payloads": schema.PAYLOADS,
    "wire_frames": schema.FRAMES,
    "wire_schemas": schema.WRITER_SCHEMAS,
    "loaded_events": schema.EVENT_FACTS,
    "loaded_purchases": schema.PURCHASE_FACTS,
    "user_versions": schema.USER_HISTORY,
    "product_versions": schema.PRODUCT_HISTORY,
    "revenue_archive": schema.REVENUE_ARCHIVE,
    "erasure_requests": schema.ERASURE_REQUESTS,
}


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{dataset_dir}/{name}.parquet")


def stream_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    # A file stream source needs a directory or glob. The braces turn the file name into a glob.
    return read_file_topic(spark, f"{dataset_dir}/{{{name}.parquet}}", TABLES[name])
