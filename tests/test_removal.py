"""Test user erasure and data retention: row deletion, file cleanup and crash recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aisleflow import schema
from aisleflow.cli import main
from aisleflow.plans import removal
from aisleflow.sources.intake import store_deliveries
from aisleflow.sources.lake import Lake
from aisleflow.warehouse.staging import upsert_new_deliveries
from aisleflow.warehouse.tables import Warehouse
from tests.support import at, make_deliveries_df, event, collect_sorted_rows, make_df

SECONDS_PER_DAY = 86_400
EVENTS = [
    event("own", 0, user_id="gone"),
    event("own letter", 1, user_id="gone", session_id="s3", cart_total=None),
    event("unowned", 2, user_id=None),
    event("unowned too", 3, user_id=None, session_id="s3"),
    event("stranger", 4, user_id=None, session_id="s2"),
    event("same session", 5),
    event("displaced", 2 * SECONDS_PER_DAY, user_id="gone"),
    event("displaced", SECONDS_PER_DAY),
    event("late", 6, arrived_at=at(3 * SECONDS_PER_DAY)),
]
RETAINED_EVENT_IDS = ["displaced", "late", "same session", "stranger"]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake(spark, f"{tmp_path}/lake")
    store_deliveries(lake, make_deliveries_df(spark, EVENTS))
    return lake


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")


def read_event_ids_on_disk(root: Path) -> list[str]:
    arrow_tables = [
        pq.ParquetFile(path).read() for path in root.rglob("part-*.parquet")
    ]
    return sorted(
        event_id for table in arrow_tables for event_id in table["event_id"].to_pylist()
    )


def crash(*_, **__):
    raise ConnectionError("the job dies here")


def test_erasure_retry_purges_user_rows_from_all_files(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    users_df = spark.sql("SELECT 'gone' AS user_id")
    unaffected_folders = lake.clean.folders(["2024-01-02"])
    upsert_new_deliveries(warehouse.newest_copies, lake.clean)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.clean, "publish", crash)
        removal.erase(lake, warehouse, users_df)
    assert lake.clean.read().count() == 5

    removal.erase(lake, warehouse, users_df)
    assert sorted(set(read_event_ids_on_disk(tmp_path))) == RETAINED_EVENT_IDS
    assert lake.clean.folders(["2024-01-02", "2024-01-03"]) == unaffected_folders
    versions = [table.version() for table in lake.tables() + warehouse.tables()]
    removal.erase(lake, warehouse, users_df)
    assert [table.version() for table in lake.tables() + warehouse.tables()] == versions

    upsert_new_deliveries(warehouse.newest_copies, lake.clean)
    staged_rows = collect_sorted_rows(
        warehouse.newest_copies.read(), "event_id", "user_id"
    )
    assert staged_rows == [(event_id, "u1") for event_id in RETAINED_EVENT_IDS[:3]]


def test_erasure_lists_files_from_earlier_runs_without_deleting(
    spark, lake, tmp_path, capsys
):
    requests = [{"user_id": "gone", "requested_at": at(0)}]
    make_df(spark, schema.ERASURE_REQUESTS, requests).write.parquet(
        f"{tmp_path}/requests"
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("lake", "warehouse", "requests")
    ]
    assert main(["erase-users", *path_args], spark) == 0
    assert collect_sorted_rows(lake.clean.read(), "user_id") == [("u1",)] * 3
    listed_paths = capsys.readouterr().out.split()
    ids_on_disk = {
        event_id
        for path in listed_paths
        for event_id in read_event_ids_on_disk(Path(path))
    }
    assert (
        len(listed_paths) == 3
        and {"own", "own letter", "unowned", "unowned too"} <= ids_on_disk
    )


def test_retention_expires_rows_by_ingestion_time(spark, lake, tmp_path, monkeypatch):
    run_time = at(751 * SECONDS_PER_DAY)
    unaffected_folders = lake.clean.folders(["2024-01-03"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.clean, "publish", crash)
        removal.apply_retention(lake, run_time)
    assert lake.clean.read().count() == 5

    report = collect_sorted_rows(
        removal.apply_retention(lake, run_time), "tier", "row_count", "rows_left"
    )
    assert report == [("archive", 1, 1)] * 2 + [("expired", 1, 0), ("expired", 2, 0)]
    assert set(read_event_ids_on_disk(tmp_path)) == {"displaced", "late"}
    assert lake.clean.folders(["2024-01-02", "2024-01-03"]) == unaffected_folders
    version = lake.clean.version()
    assert (
        main(["retain", f"--lake={tmp_path}/lake", f"--run-time={run_time}"], spark)
        == 0
    )
    assert lake.clean.version() == version


def test_retention_policy_rejects_out_of_order_thresholds():
    with pytest.raises(ValueError):
        removal.RetentionPolicy(expired=timedelta(days=1))
