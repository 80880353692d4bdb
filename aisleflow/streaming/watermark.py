"""Event-time watermark helpers for the streaming jobs."""

import json
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, when

from aisleflow.functions.clock import format_duration
from aisleflow.functions.events import safe_epoch_millis
from aisleflow.sources.files import Folder

WATERMARK_DELAY = timedelta(seconds=20)
OFFSET_LOG_VERSION = "v1"


def watermark_and_filter(
    deliveries: DataFrame, condition: Column, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Add a watermarked event-time column ``ts``, then filter by ``condition``.

    *All* deliveries advance the watermark, including those filtered out. Spark would push a plain
    filter below the watermark, leaving windows open until the next matching row arrives.
    Referencing ``ts`` in the filter prevents that predicate pushdown.
    """
    return (
        deliveries.withColumn("ts", timestamp_millis(safe_epoch_millis()))
        .withWatermark("ts", format_duration(delay))
        .filter(when(condition, col("ts")).isNotNull())
    )


def read_late_row_watermark(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> int:
    """Return the watermark used to drop a batch's late rows, in epoch milliseconds, or 0 if none.

    This is the previous batch's watermark, which the checkpoint persists across restarts.
    """
    if batch_id == 0:
        return 0
    log_entry = Folder(spark, checkpoint_path).read_text(f"offsets/{batch_id - 1}")
    version, _, body = log_entry.partition("\n")
    if version != OFFSET_LOG_VERSION:
        raise ValueError(
            f"Cannot read a watermark from an offset log of version {version!r}"
        )
    return json.loads(body.partition("\n")[0])["batchWatermarkMs"]
