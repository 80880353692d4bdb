"""Test shuffle bytes per event for expensive jobs when no table is small enough to broadcast."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime
from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aisleflow.catalog import get_all_queries
from aisleflow.operators.sieve import Sieve
from aisleflow.session import settings
from aisleflow.sources.lake import to_clean_rows
from aisleflow.warehouse.inputs import (
    deliveries,
    create_empty_lake,
    create_empty_warehouse,
)
from aisleflow.warehouse.staging import upsert_new_deliveries
from tests import shops
from tests.support import START, at, event

NUM_EVENTS = 24_000
SECONDS_PER_DAY = 86_400

# A single shuffle of full event rows writes about 100 bytes per event.
BYTES_PER_EVENT = {
    "export_plain_tables": 120,
    "refresh_with_lookback": 150,
    "refresh_retry_after_crash": 110,
    "stream_to_funnel_two_cycles": 150,
    "purchase_reach_probability": 200,
    "refresh_incremental": 100,
    "ingest_with_scheduled_refresh": 200,
    "quality_report": 100,
    "refresh_first_load": 100,
    "upsert_late_facts": 200,
    "predict_next_action": 300,
    "score_unusual_sessions": 220,
    "load_fact_purchases": 20,
}


def make_hashed_id(prefix: str, index: int) -> str:
    return md5(f"{prefix}{index}".encode()).hexdigest()


@pytest.fixture(scope="module")
def busy_day(tmp_path_factory) -> str:
    """Write a day of synthetic events with a few duplicates. The second half arrives a day late."""
    midnight = (datetime(2025, 3, 23) - START).total_seconds()

    def make_event(n: int) -> dict:
        session_index, is_purchase = n // 6, n % 30 == 5
        return event(
            make_hashed_id("event", n),
            midnight + n,
            "purchase" if is_purchase else "view_item",
            arrived_at=at(midnight + n + SECONDS_PER_DAY * (2 * n >= NUM_EVENTS)),
            session_id=make_hashed_id("session", session_index),
            client_id=make_hashed_id("client", session_index % 100),
            user_id=f"u{session_index % 100}",
            utm_source="mail",
            product_id=f"p{n % 7}",
            price=1.0,
            quantity=1,
            transaction_id=f"t{n}" if is_purchase else None,
        )

    event_indices = [*range(NUM_EVENTS), *range(0, NUM_EVENTS, 50)]
    rows = [
        make_event(n) | {"log_offset": offset} for offset, n in enumerate(event_indices)
    ]
    return shops.write_dataset(tmp_path_factory.mktemp("busy"), {"shop_events": rows})


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of an action's shuffle files, polling as Spark soon deletes them."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir")

    def list_shuffle_files() -> set[Path]:
        pattern = "blockmgr-*/*/shuffle_*.data"
        return {
            file for root in local_dirs.split(",") for file in Path(root).glob(pattern)
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not is_done:
            is_done = bool(wait([future], timeout=0.1).done)
            for file in list_shuffle_files().difference(existing_files, file_sizes):
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
        future.result()
    return sum(file_sizes.values())


@pytest.mark.parametrize("name", BYTES_PER_EVENT)
def test_shuffle_bytes_per_event_stay_within_budget(spark, busy_day, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: get_all_queries()[name](spark, busy_day).collect()
        )
    assert 0 < shuffle_bytes / NUM_EVENTS < BYTES_PER_EVENT[name]


def test_incremental_staging_shuffles_each_id_hash_once(spark, busy_day):
    clean_table = create_empty_lake(spark).clean
    latest_table = create_empty_warehouse(spark).newest_copies
    clean_df = to_clean_rows(deliveries(spark, busy_day))
    clean_table.append(clean_df.filter(f"log_offset < {NUM_EVENTS // 2}"))
    upsert_new_deliveries(latest_table, clean_table)
    clean_table.append(
        clean_df.filter(f"log_offset BETWEEN {NUM_EVENTS // 2} AND {NUM_EVENTS}")
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, Sieve.of_repeats("event_id", clean_table.read()).words.count
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: upsert_new_deliveries(latest_table, clean_table)
        )
        < 1.5 * baseline_bytes
    )
    assert latest_table.read().count() == NUM_EVENTS
