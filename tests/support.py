"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aisleflow.functions.clock import EPOCH, duration_millis
from aisleflow.functions.events import is_valid
from aisleflow.plain_sql import prepend_ctes
from aisleflow.schema import DELIVERIES
from aisleflow.session import create_small_dataframe
from aisleflow.sources.dataset import TABLES
from aisleflow.warehouse.staging import stage_events

START = datetime(2024, 1, 1)


def at(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def event(
    event_id: str, offset_seconds: float, name: str = "view_item", **fields
) -> dict:
    """Build a valid delivery record timestamped ``offset_seconds`` after ``START``."""
    defaults = {
        "session_id": "s1",
        "client_id": "c1",
        "user_id": "u1",
        "cart_total": 0.0,
    }
    key_fields = {
        "event_id": event_id,
        "event_timestamp": duration_millis(at(offset_seconds) - EPOCH),
    }
    return (
        defaults
        | key_fields
        | {"event_name": name, "arrived_at": at(offset_seconds)}
        | fields
    )


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_deliveries_df(
    spark: SparkSession, rows: Iterable[dict], first_offset: int = 0
) -> DataFrame:
    rows_with_offsets = [
        {"log_offset": offset} | row for offset, row in enumerate(rows, first_offset)
    ]
    return make_df(spark, DELIVERIES, rows_with_offsets)


def make_staged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return stage_events(make_deliveries_df(spark, rows).filter(is_valid()))


def connect(dataset: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{dataset}/{name}.parquet'")
    return connection


def ask(dataset: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the dataset's tables and the shared CTEs, and return its rows."""
    return connect(dataset).execute(prepend_ctes(sql)).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(
    result: DataFrame | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Return the result's rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or ["*"]).collect()
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results match, ignoring row order, with a relative tolerance for floats."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
