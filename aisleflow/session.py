"""Spark session configuration and helpers for running multiple actions from one job."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a few months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A refresh reuses all its codegen stages, and has more than the default cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "aisleflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. By default, ``spark-submit`` sets master."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    The settings are session-wide, so concurrent jobs should each use their own session.
    """
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Clone the session and its settings, so that config changes don't affect other jobs."""
    # PySpark makes every newly constructed session the default, so copy the caller's instead.
    session = copy(spark)
    vars(session).pop("conf", None)
    session._jsparkSession = spark._jsparkSession.cloneSession()
    return session


def with_settings(rows: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to an isolated session, so the settings apply only to its actions.

    See :func:`create_isolated_session`.
    """
    view_name = f"rows_{uuid4().hex}"
    rows.createTempView(view_name)
    try:
        session = create_isolated_session(rows.sparkSession)
        for key, value in values.items():
            session.conf.set(key, value)
        return session.table(view_name)
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python tasks."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_module_with_tasks(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
