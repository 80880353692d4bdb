"""Streaming ingestion and scheduled refreshes, running together in one application."""

import logging
import time
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.clock import EPOCH, MINUTE, as_utc
from aisleflow.plans.refresh import RefreshReport, refresh
from aisleflow.sources.lake import Lake
from aisleflow.streaming.runner import raise_if_failed, stopping
from aisleflow.warehouse.dimensions import SNAPSHOT_PERIOD
from aisleflow.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


class Clock:
    """The wall clock. Replays inject their own implementation."""

    def now(self) -> datetime:
        """Return the current time in UTC."""
        return as_utc(datetime.now(UTC))

    def wait(self) -> None:
        """Sleep for one polling interval."""
        time.sleep(1)


def refresh_with_retry(
    lake: Lake, warehouse: Warehouse, run_time: datetime, pause: timedelta = MINUTE
) -> RefreshReport:
    """Run a refresh, retrying once with the same run time if the first attempt raises.

    The retry reuses layers that were already written and validated, if their tables are unchanged.
    """
    progress = RefreshReport(run_time)
    try:
        return refresh(lake, warehouse, run_time, progress=progress)
    except Exception as error:
        log.warning(
            "The refresh of %s broke off and will be retried: %s", run_time, error
        )
        time.sleep(pause.total_seconds())
        return refresh(lake, warehouse, run_time, progress=progress)


def on_the_clock(
    ingest_queries: Sequence[StreamingQuery],
    period: timedelta = SNAPSHOT_PERIOD,
    clock: Clock = Clock(),
) -> Iterator[datetime]:
    """Yield each ``period`` boundary when due, while ingestion runs. Missed ones are skipped."""

    def get_latest_boundary() -> datetime:
        return EPOCH + (clock.now() - EPOCH) // period * period

    last_boundary = get_latest_boundary()
    while all(query.isActive for query in ingest_queries):
        if get_latest_boundary() > last_boundary:
            last_boundary = get_latest_boundary()
            yield last_boundary
        else:
            clock.wait()


def refresh_during_ingest(
    ingest_queries: Sequence[StreamingQuery],
    lake: Lake,
    warehouse: Warehouse,
    clock: Clock = Clock(),
) -> Iterator[RefreshReport]:
    """Refresh the warehouse from the lakes every half hour until ingestion stops.

    Each refresh reads the batches committed before it started. A failed check is reported and
    processing continues. If ingestion fails, or a refresh and its retry both raise, all queries
    are stopped and the error propagates.
    """
    with stopping(ingest_queries):
        for run_time in on_the_clock(ingest_queries, clock=clock):
            raise_if_failed(ingest_queries)
            yield refresh_with_retry(lake, warehouse, run_time)
        raise_if_failed(ingest_queries)
