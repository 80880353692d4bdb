"""Reprocess quarantined frames that arrived before their writer schema was registered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aisleflow.sources.avro_frames import DECODED_OUTCOMES, decode_frames
from aisleflow.sources.intake import frames_to_deliveries
from aisleflow.sources.lake import Lake, to_clean_rows, to_dead_letter_rows
from aisleflow.sources.scratch import materialize
from aisleflow.sources.table import Table


def _append_missing(table: Table, df: DataFrame) -> None:
    dates = {day for (day,) in df.select("event_date").distinct().collect()}
    existing_df = table.read(table.folders(dates))
    table.append(df.join(existing_df, ["log_offset", "event_id"], "left_anti"))


def replay_frames(lake: Lake, registry: DataFrame) -> DataFrame:
    """Retry decoding the frames quarantined as ``unknown_schema`` and return their new outcomes.

    Recovered rows are appended to their lake table before they are removed from quarantine, and
    offsets that are already stored are skipped, so an interrupted replay is safe to rerun. Their
    revenue windows will already have closed, so the affected dates need a backfill.
    """
    quarantine = lake.rejected_frames
    folders = lake.rejected_frames.folders()
    quarantined_df = quarantine.read(folders)
    is_unknown_schema = col("outcome") == "unknown_schema"
    retried_df = materialize(
        decode_frames(quarantined_df.filter(is_unknown_schema), registry)
    )
    if not retried_df.filter(~is_unknown_schema).isEmpty():
        _append_missing(lake.clean, to_clean_rows(frames_to_deliveries(retried_df)))
        _append_missing(
            lake.dead_letters, to_dead_letter_rows(frames_to_deliveries(retried_df))
        )
        failed_df = retried_df.filter(~col("outcome").isin(*DECODED_OUTCOMES))
        quarantine.replace(
            folders,
            quarantined_df.filter(~is_unknown_schema).union(
                failed_df.select(quarantined_df.columns)
            ),
        )
    return retried_df.select("frame_offset", "outcome")
