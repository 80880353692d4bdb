"""Streaming sources for the event topic: Kafka or an append-only folder of Parquet files."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from aisleflow.functions.clock import timestamp_literal, to_timestamp_ntz
from aisleflow.schema import DELIVERIES
from aisleflow.sources.files import HIGH_COMPRESSION_CODEC, Folder


def read_file_topic(
    spark: SparkSession,
    path: str,
    schema: StructType = DELIVERIES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a folder of Parquet files, starting with the oldest."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Relay:
    """A staging folder that passes each batch from one streaming query to another exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def send(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch atomically, skipping it if an earlier attempt already committed it."""
        batch_dir = f"batch-{batch_id:012d}"
        temp_dir = f"_draft-{uuid4().hex}"
        if not self._folder.exists(batch_dir):
            output_df = df.select(self._schema.names).to(self._schema)
            output_df.hint("rebalance").write.parquet(f"{self._folder.path}/{temp_dir}")
            self._folder.move(temp_dir, batch_dir)

    def stream(self) -> DataFrame:
        """Stream all existing and future committed batches."""
        return read_file_topic(
            self._spark, f"{self._folder.path}/batch-*", self._schema
        )


def read_kafka_topic(
    spark: SparkSession, servers: str, topic: str, messages_per_batch: int | None = None
) -> DataFrame:
    """Stream a Kafka topic's frames from its earliest offset. Requires Spark's Kafka connector."""
    reader = spark.readStream.format("kafka").options(
        **{
            "kafka.bootstrap.servers": servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
    )
    if messages_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", messages_per_batch)
    return kafka_records_to_frames(reader.load())


def kafka_records_to_frames(messages: DataFrame) -> DataFrame:
    """Convert Kafka records to frames, with the partition in the high bits of ``frame_offset``."""
    return messages.select(
        (shiftleft(col("partition").cast("long"), 48) + col("offset")).alias(
            "frame_offset"
        ),
        to_timestamp_ntz(col("timestamp")).alias("arrived_at"),
        col("value").alias("frame_bytes"),
    )


def replay_in_parts(
    recorded_df: DataFrame, path: str, cutoffs: Sequence[datetime]
) -> Iterator[int]:
    """Replay a recorded topic into a topic folder in parts, split by arrival time at ``cutoffs``.

    Yields each part's zero-based index after writing it. The last part has the remaining rows.
    """
    for index, (start, end) in enumerate(pairwise([None, *cutoffs, None])):
        part_df = recorded_df
        if start:
            part_df = part_df.filter(col("arrived_at") >= timestamp_literal(start))
        if end:
            part_df = part_df.filter(col("arrived_at") < timestamp_literal(end))
        part_df.write.mode("append").parquet(path, compression=HIGH_COMPRESSION_CODEC)
        yield index
