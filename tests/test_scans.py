"""Test how many times each refresh step scans its input. All events are synthetic."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from aisleflow.operators.upsert import upsert
from aisleflow.plans import refresh as job
from aisleflow.plans.continuous import refresh_with_retry
from aisleflow.plans.rollback import roll_back
from aisleflow.quality.checks import NotNull, Unique, count_rows, run_checks
from aisleflow.schema import TEXT, record
from aisleflow.session import create_small_dataframe
from aisleflow.sources.lake import Lake, to_clean_rows
from aisleflow.sources.table import Table
from aisleflow.warehouse.staging import normalize_events
from aisleflow.warehouse.tables import Warehouse
from tests.support import assert_same_rows, at, make_deliveries_df, event


class ScanRowCounter:
    """Counts the rows Spark reads from instrumented DataFrames, using an accumulator."""

    def __init__(self, spark: SparkSession):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_batch_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.coalesce(1).mapInArrow(count_batch_rows, df.schema)


@pytest.fixture
def meter(spark) -> ScanRowCounter:
    return ScanRowCounter(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


def test_both_dimensions_share_two_event_scans(spark, warehouse, meter):
    rows = [
        event("e1", 1, user_id="same", product_id="same", price=1.0, utm_source="old"),
        event("e2", 9, user_id="same", product_id="", utm_source="new"),
        event("e3", 5, user_id="tied", product_id="tied", price=3.0, utm_source="lost"),
        *[event("e4", 5, user_id="tied", product_id="tied", price=2.0)] * 2,
        event("e5", 7, user_id=None, product_id="unpriced"),
        event(
            "e6", 0, user_id="", product_id="timeless", price=4.0, event_timestamp=None
        ),
    ]
    job._write_dimensions(
        meter.watch(normalize_events(make_deliveries_df(spark, rows))),
        warehouse,
        at(60),
    )
    assert_same_rows(
        warehouse.dim_products.read().select("product_id", "price"),
        [("same", 1.0), ("tied", 2.0), ("unpriced", None), ("timeless", 4.0)],
    )
    assert_same_rows(
        warehouse.dim_user.read().select("user_id", "utm_source"),
        [("same", "new"), ("tied", None), ("", None)],
    )
    assert meter.rows.value == 2 * len(rows)


def test_row_count_reuses_row_level_check_scan(spark, meter):
    df = create_small_dataframe(
        spark, [("a",), ("a",), ("",), (None,), (None,)], record(id=TEXT)
    )
    tables = {
        "checked": meter.watch(df),
        "empty": df.limit(0),
        "keyed": df,
        "unchecked": df,
    }
    checks = [NotNull("checked", "id"), Unique("keyed", "id"), NotNull("empty", "id")]
    results = run_checks(tables, checks)
    assert [(result.check, result.failures) for result in results] == list(
        zip(checks, [2, 1, 0])
    )
    assert count_rows(tables, results) == {
        "checked": 5,
        "empty": 0,
        "keyed": 5,
        "unchecked": 5,
    }
    assert meter.rows.value == 5


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, f"{tmp_path}/lake")


def append_to_clean_lake(lake: Lake, *rows: dict) -> None:
    lake.clean.append(to_clean_rows(make_deliveries_df(lake.spark, rows)))


def fail_next_commit(table: Table, before_failure=lambda: None) -> None:
    """Fail the table's next commit, first calling ``before_failure`` to simulate a concurrent job."""

    def fail(*args, **kwargs):
        del table.publish
        before_failure()
        raise ConnectionError("storage is away")

    table.publish = fail


def test_retry_resumes_after_validated_layers(lake, warehouse, monkeypatch):
    append_to_clean_lake(lake, event("e1", 1, utm_source="mail"))
    for step in ("snapshot", "run_checks"):
        monkeypatch.setattr(job, step, Mock(wraps=getattr(job, step)))
    fail_next_commit(warehouse.fact_purchases)
    report = refresh_with_retry(lake, warehouse, at(60), timedelta(0))
    assert [result.status for result in report.results] == ["pass"] * 24
    assert (report.row_counts["dim_user"], report.row_counts["fact_events"]) == (1, 1)
    assert_same_rows(warehouse.funnel.read(), [("mail", 1, 1, 0, 0)])
    assert (job.snapshot.call_count, job.run_checks.call_count) == (2, 3)


@pytest.mark.parametrize(
    "change, users", [("nothing", 1), ("new rows", 2), ("rollback", 1)]
)
def test_retry_detects_concurrent_changes_and_enforces_quality_gates(
    lake, warehouse, change, users
):
    concurrent_changes = {
        "nothing": lambda: None,
        "new rows": lambda: append_to_clean_lake(lake, event("e2", 2, user_id="u2")),
        "rollback": lambda: roll_back(warehouse, at(60)),
    }
    append_to_clean_lake(lake, event("e1", 1, client_id=None))
    fail_next_commit(warehouse.check_results, concurrent_changes[change])
    report = refresh_with_retry(lake, warehouse, at(60), timedelta(0))
    assert report.failed and report.layers == ["staging", "dimensions"]
    assert report.row_counts["dim_user"] == warehouse.dim_user.read().count() == users
    assert warehouse.check_results.read().count() == 24


EXISTING_ROWS = [
    ("mon", "moved"),
    ("mon", "moved"),
    ("mon", "kept"),
    ("mon", None),
    (None, ""),
]
INCOMING_ROWS = [
    ("tue", "moved"),
    ("tue", "new"),
    ("tue", "new"),
    (None, None),
    ("mon", ""),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path), record(day=TEXT, id=TEXT), "day")
    table.append(create_small_dataframe(spark, EXISTING_ROWS, table.schema))
    return table


@pytest.mark.parametrize("arranged", [True, False])
def test_upsert_evaluates_input_once_and_commits_once(spark, table, meter, arranged):
    incoming_df = meter.watch(
        create_small_dataframe(spark, INCOMING_ROWS, table.schema)
    )
    assert upsert(table, incoming_df, "id", arranged) == 3
    assert_same_rows(table.read(), [*INCOMING_ROWS, ("mon", "kept"), ("mon", None)])
    assert table.version().number == 2
    assert meter.rows.value == len(INCOMING_ROWS)


def test_empty_upsert_does_not_scan_target_rows(spark, table, meter, monkeypatch):
    original_read = table.read
    monkeypatch.setattr(
        table, "read", lambda *folders: meter.watch(original_read(*folders))
    )
    assert (
        upsert(table, original_read().filter("id = 'absent'"), "id", arranged=True) == 0
    )
    assert_same_rows(original_read(), EXISTING_ROWS)
    assert meter.rows.value == 0
