"""Replay recorded deliveries through the live pipeline using a simulated clock."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.clock import EPOCH
from aisleflow.plans.continuous import Clock
from aisleflow.sources.table import Table
from aisleflow.sources.topic import replay_in_parts

POLL_SECONDS = 0.1


class ReplayClock(Clock):
    """A clock that advances to each of ``run_times`` once all earlier deliveries are ingested.

    The next part is published as soon as the current refresh has updated ``staging_table``, so it
    arrives while the refresh is still running. Ingestion is stopped after the last run.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        topic: str,
        run_times: Sequence[datetime],
        ingest_queries: Sequence[StreamingQuery],
        staging_table: Table,
    ):
        self._parts = replay_in_parts(deliveries, topic, run_times[:-1])
        self._stops = run_times
        self._ingest = ingest_queries
        self._staged = staging_table
        self._now = EPOCH
        self._idle = Event()
        self._feeder = ThreadPoolExecutor(1)
        self._delivery = self._feeder.submit(next, self._parts)

    def __enter__(self) -> "ReplayClock":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._idle.set()
        self._feeder.shutdown()

    def _deliver_after(self, version: int) -> int | None:
        while self._staged.version().number == version and not self._idle.wait(
            POLL_SECONDS
        ):
            pass
        return next(self._parts, None)

    def now(self) -> datetime:
        return self._now

    def wait(self) -> None:
        self._idle.set()
        if (part_index := self._delivery.result()) is None:
            for query in self._ingest:
                query.stop()
            return
        for query in self._ingest:
            query.processAllAvailable()
        self._now = self._stops[part_index]
        self._idle.clear()
        self._delivery = self._feeder.submit(
            self._deliver_after, self._staged.version().number
        )
