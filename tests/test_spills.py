"""Test that no refresh task sorts all its events, which would spill on a full input split."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from aisleflow.plans.queries import refresh_first_load
from aisleflow.session import build_session
from aisleflow.sources.table import MAX_OPEN_FILES
from tests import shops
from tests.conftest import FAST_JVM_OPTIONS
from tests.support import event

NUM_EVENTS = 6_000
SECONDS_PER_DAY = 86_400


def load_with_little_memory(dataset: str, folder: Path) -> dict[str, int]:
    """Run an initial load, forcing sorts over 1,000 rows to spill, and return table row counts."""
    spark_conf = {
        "spark.shuffle.spill.numElementsForceSpillThreshold": "1000",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("aisleflow-spills", "local[2]", spark_conf) as spark:
        report_df = refresh_first_load(spark, dataset)
        return dict(report_df.select("table_name", "row_count").collect())


def test_initial_load_does_not_spill(tmp_path, tmp_path_factory):
    fields = {"utm_source": "mail", "price": 1.0}
    rows = [
        event(
            f"e{n}",
            30 * n,
            log_offset=n,
            user_id=f"u{n % 50}",
            product_id=f"p{n % 7}",
            **fields,
        )
        for n in range(NUM_EVENTS)
    ]
    dataset = shops.write_dataset(
        tmp_path_factory.mktemp("shop"), {"shop_events": rows}
    )
    # These settings are fixed at Spark startup, so the load must run in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        counts = pool.submit(load_with_little_memory, dataset, tmp_path).result()
    assert (counts["fact_events"], counts["dim_user"], counts["dim_products"]) == (
        NUM_EVENTS,
        50,
        7,
    )
    (event_log,) = tmp_path.glob("local-*")
    task_metrics = [
        json.loads(line).get("Task Metrics")
        for line in event_log.read_text().splitlines()
    ]
    assert {metrics["Disk Bytes Spilled"] for metrics in task_metrics if metrics} == {0}


def test_initial_load_does_not_spill_when_dates_exceed_max_open_files(
    tmp_path, tmp_path_factory
):
    days = MAX_OPEN_FILES + 8
    rows = [
        event(f"e{n}", SECONDS_PER_DAY * (n % days), log_offset=n)
        for n in range(NUM_EVENTS)
    ]
    dataset = shops.write_dataset(
        tmp_path_factory.mktemp("shop"), {"shop_events": rows}
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        counts = pool.submit(load_with_little_memory, dataset, tmp_path).result()
    assert (counts["stg_events"], counts["fact_events"]) == (NUM_EVENTS, NUM_EVENTS)
    (event_log,) = tmp_path.glob("local-*")
    task_metrics = [
        json.loads(line).get("Task Metrics")
        for line in event_log.read_text().splitlines()
    ]
    assert {metrics["Disk Bytes Spilled"] for metrics in task_metrics if metrics} == {0}
