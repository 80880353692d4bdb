"""Start and await streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aisleflow.functions.clock import format_duration
from aisleflow.session import settings
from aisleflow.sources.files import Folder
from aisleflow.sources.table import MicroBatch

CHECKPOINT_INTERVAL = timedelta(seconds=10)
CLUSTER_STATE_PARTITIONS = 200

BatchWriter = Callable[[DataFrame, MicroBatch], object]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_PARTITIONS = "spark.sql.shuffle.partitions"

_REQUIRED_SETTINGS = {
    # Close windows as soon as the watermark passes them, even if no new data arrives.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge a hot key's rows into session windows before they are shuffled.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint manager runs several shell commands per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def _query_settings(
    spark: SparkSession, checkpoint_path: str, growing_state: bool
) -> dict[str, str]:
    """Return a query's required Spark settings, plus defaults that the session can override."""
    # A cluster may scale after startup, so derive partitions from the core count only in local mode.
    sc = spark.sparkContext
    is_local = sc.master.partition("[")[0] == "local"
    num_partitions = sc.defaultParallelism if is_local else CLUSTER_STATE_PARTITIONS
    defaults = {_PARTITIONS: str(num_partitions)}
    if growing_state:
        defaults |= _ROCKSDB_STATE_SETTINGS
    if Folder(spark, checkpoint_path).is_mounted():
        defaults |= _MOUNTED_CHECKPOINT_SETTINGS
    query_conf = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    return query_conf | _REQUIRED_SETTINGS


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for streaming queries.

    Without an ``interval``, a query processes all available data and terminates. In both modes
    the checkpoint is retained, and a restarted query resumes from it.

    ``state_partitions`` is fixed when a query first starts. It defaults to the session's shuffle
    partition count, if explicitly set.
    """

    checkpoints: str
    interval: timedelta | None = None
    state_partitions: int | None = None

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint path of the named query."""
        return f"{self.checkpoints}/{name}"

    def start(
        self,
        name: str,
        stream: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
        growing_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``batch_writer``.

        Spark reprocesses the last batch after a failure. To keep writes idempotent,
        ``batch_writer`` passes the batch identifier to its tables, which skip committed batches.

        Set ``growing_state`` for unbounded state that no watermark evicts, to store it in RocksDB
        instead of on the heap.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Stateful queries disable adaptive execution, but their output is a regular batch.
            with settings(session, {"spark.sql.adaptive.enabled": "true"}):
                batch_writer(batch_df, MicroBatch(query_id, batch_id))

        spark = stream.sparkSession
        checkpoint_path = self.checkpoint(name)
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(write_batch)
        )
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_duration(self.interval))
        query_conf = _query_settings(spark, checkpoint_path, growing_state)
        if self.state_partitions:
            query_conf[_PARTITIONS] = str(self.state_partitions)
        with settings(spark, query_conf):
            return writer.start()


@contextmanager
def stopping(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the context exits, including on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def raise_if_failed(queries: Sequence[StreamingQuery]) -> None:
    """Raise the exception of the first failed query, if any."""
    for query in queries:
        if error := query.exception():
            raise error


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others."""
    with stopping(queries):
        for query in queries:
            while not query.awaitTermination(timeout=1):
                raise_if_failed(queries)
