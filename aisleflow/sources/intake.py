"""Route incoming messages to the clean, dead-letter or quarantine tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aisleflow.session import cached, run_in_parallel
from aisleflow.sources.avro_frames import DECODED_OUTCOMES
from aisleflow.sources.lake import Lake, to_clean_rows, to_dead_letter_rows
from aisleflow.sources.table import MicroBatch


def payloads_to_deliveries(inspected: DataFrame) -> DataFrame:
    """Convert JSON payloads that passed schema validation to deliveries."""
    valid_df = inspected.filter(col("reason").isNull())
    return valid_df.withColumnsRenamed(
        {"payload_id": "log_offset", "sent_at": "arrived_at"}
    )


def frames_to_deliveries(decoded: DataFrame) -> DataFrame:
    """Convert successfully decoded Avro frames to deliveries."""
    valid_df = decoded.filter(col("outcome").isin(*DECODED_OUTCOMES))
    return valid_df.withColumnRenamed("frame_offset", "log_offset")


def store_deliveries(
    lake: Lake, deliveries: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Append each delivery to either the clean table or the dead-letter table."""
    run_in_parallel(
        lake.spark,
        partial(lake.clean.append, to_clean_rows(deliveries), batch),
        partial(lake.dead_letters.append, to_dead_letter_rows(deliveries), batch),
    )


def store_payloads(
    lake: Lake, inspected: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Quarantine payloads that fail schema validation, with the reason, and store the rest."""
    with cached(inspected):
        lake.rejected_payloads.append(
            inspected.filter(col("reason").isNotNull()), batch
        )
        store_deliveries(lake, payloads_to_deliveries(inspected), batch)


def store_frames(
    lake: Lake, decoded: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Quarantine undecodable frames with their raw bytes, and store the rest."""
    with cached(decoded):
        rejected_df = decoded.filter(~col("outcome").isin(*DECODED_OUTCOMES))
        lake.rejected_frames.append(rejected_df, batch)
        store_deliveries(lake, frames_to_deliveries(decoded), batch)
