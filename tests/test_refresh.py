"""Test the refresh job against a DuckDB reference warehouse and hand-computed results."""

import pytest

from aisleflow.functions.clock import DAY
from aisleflow.plans import queries
from aisleflow.plans.maintenance import compact
from aisleflow.plans.refresh import refresh
from aisleflow.plans.rollback import get_current_folders, roll_back
from aisleflow.quality.checks import NotNull, Satisfies
from aisleflow.schema import EVENT_FIELDS
from aisleflow.sources.intake import store_deliveries
from aisleflow.sources.lake import Lake
from aisleflow.sources.table import Table
from aisleflow.warehouse.staging import stage_events
from aisleflow.warehouse.tables import TABLE_KEYS, Warehouse
from tests.plain_warehouse import LAYERS, ReferenceWarehouse
from tests.support import (
    START,
    ask,
    assert_same_rows,
    at,
    make_deliveries_df,
    event,
    collect_sorted_rows,
)
from tests.test_decoding import parse_reference_payload


def count_checks_with_status(
    report: list[tuple], table_name: str, status: str
) -> int | None:
    statuses = [row[-1] for row in report if row[0] == table_name]
    return None if "skipped" in statuses else statuses.count(status)


def test_first_load(spark, dataset):
    reference = ReferenceWarehouse(dataset, filled=False)
    report = reference.refresh()
    expected = [
        (
            name,
            layer,
            count_checks_with_status(report, name, "fail") is not None,
            reference.count(f"FROM {name}"),
        )
        + (
            count_checks_with_status(report, name, "fail"),
            count_checks_with_status(report, name, "warn"),
        )
        for layer, models in LAYERS.items()
        for name in models
    ]
    assert_same_rows(queries.refresh_first_load(spark, dataset), expected)


def test_quality_report(spark, dataset):
    report = ReferenceWarehouse(dataset, filled=False).refresh(gated=False)
    assert len(report) == 24
    assert_same_rows(
        queries.quality_report(spark, dataset), [row[:3] + row[4:] for row in report]
    )


def test_incremental_refresh_and_retry(spark, dataset):
    reference = ReferenceWarehouse(dataset, filled=True)
    before = {
        name: reference.rows(f"FROM {name}")
        for name in LAYERS["dimensions"] | LAYERS["marts"]
    }
    report, expected = reference.refresh(), []
    for name, old_rows in before.items():
        new_rows = reference.rows(f"FROM {name}")
        failed_count = count_checks_with_status(report, name, "fail")
        changed_count = len(set(map(repr, old_rows)) - set(map(repr, new_rows)))
        row_counts = (
            len(old_rows),
            len(new_rows) - len(old_rows),
            changed_count,
            len(new_rows),
        )
        expected.append((name, failed_count is not None, *row_counts, failed_count))
    assert_same_rows(queries.refresh_incremental(spark, dataset), expected)
    expected_funnel = reference.rows("FROM mart_conversion_funnel")
    assert_same_rows(queries.refresh_retry_after_crash(spark, dataset), expected_funnel)


def index_rows_by_key(reference: ReferenceWarehouse) -> dict[tuple, dict]:
    """Index dimension history and fact rows by table name, key and timestamp."""
    return {
        (name, row[key_col], row[time_col]): row
        for name, (key_col, time_col) in TABLE_KEYS.items()
        for (row,) in reference.rows(f"SELECT own FROM {name} AS own")
    }


def test_lookback_refreshes_match_full_restaging(spark, dataset):
    reference = ReferenceWarehouse(dataset, filled=True)
    for run_time, arrival_filter in [
        ("00:00", "arrived_at < '2025-03-24'"),
        ("00:30", "true"),
    ]:
        reference.use_events(f"FROM recording WHERE {arrival_filter}")
        reference.refresh(f"2025-04-07 {run_time}:00")
    result = queries.refresh_with_lookback(spark, dataset)
    expected = [
        (*key, *map(row.get, result.columns[3:]))
        for key, row in index_rows_by_key(reference).items()
    ]
    assert_same_rows(result, expected)


def test_refresh_from_payloads_and_rollback(spark, dataset):
    payloads = ask(dataset, "SELECT payload FROM producer_payloads")
    parsed = [parse_reference_payload(*row) for row in payloads]
    accepted = [
        dict(zip(EVENT_FIELDS, values)) for values, reason, _ in parsed if not reason
    ]
    reference = ReferenceWarehouse(dataset, filled=True)
    reference.db.register("accepted", make_deliveries_df(spark, accepted).toArrow())
    reference.use_events("FROM accepted")
    before = index_rows_by_key(reference)
    assert_same_rows(
        queries.refresh_stops_on_error(spark, dataset), reference.refresh()
    )

    fact_keys = {key[:2] for key in before if key[0].startswith("fact")}
    reverted_rows = [
        (
            *key,
            (
                "restored"
                if key[:2] in fact_keys
                else "reopened" if key in before else "removed"
            ),
        )
        + (row.get("client_id"), row.get("price"))
        for key, row in index_rows_by_key(reference).items()
        if repr(row) != repr(before.get(key))
    ]
    assert_same_rows(queries.rollback_failed_refresh(spark, dataset), reverted_rows)


def run_incremental_refreshes(
    dataset: str, *cutoffs: str
) -> tuple[ReferenceWarehouse, list[tuple]]:
    """Refresh at each cutoff and at the end; return the warehouse and per-run row counts."""
    reference = ReferenceWarehouse(dataset, filled=False)
    run_log = []
    # These jobs load the revenue lake from the stream, so the archive's invalid dates do not apply.
    reference.db.execute("CREATE TABLE no_archive AS FROM revenue_archive LIMIT 0")
    reference.db.execute("CREATE OR REPLACE VIEW revenue_archive AS FROM no_archive")
    runs = {cutoff: f"arrived_at < '{cutoff}'" for cutoff in cutoffs} | {
        "2025-04-07 00:00:00": "true"
    }
    for run_time, arrival_filter in runs.items():
        reference.use_events(f"FROM recording WHERE {arrival_filter}")
        failed = any(row[-1] == "fail" for row in reference.refresh(run_time))
        tables = ["stg_events", *LAYERS["dimensions"], *LAYERS["marts"]]
        run_log += [
            (run_time, failed, name, reference.count(f"FROM {name}")) for name in tables
        ]
    return reference, run_log


def test_stream_to_funnel_over_two_cycles(spark, dataset):
    reference, _ = run_incremental_refreshes(dataset, "2025-03-24 00:00:00")
    expected_funnel = reference.rows("FROM mart_conversion_funnel")
    assert_same_rows(
        queries.stream_to_funnel_two_cycles(spark, dataset), expected_funnel
    )


def test_scheduled_refreshes_during_streaming_ingest(spark, dataset):
    _, expected = run_incremental_refreshes(
        dataset, "2025-03-24 00:00:00", "2025-03-24 00:30:00"
    )
    actual = queries.ingest_with_scheduled_refresh(spark, dataset).collect()
    assert_same_rows([(str(row.run_time), *row[1:]) for row in actual], expected)
    assert not spark.streams.active


def _make_session_fields(
    index: int, utm_source: str, user_id: str | None = None
) -> dict:
    ids = {
        "session_id": f"s{index}",
        "client_id": f"c{index}",
        "user_id": user_id or f"u{index}",
    }
    return ids | {"utm_source": utm_source}


def _make_line_item(product_id: str, price: float, cart_total: float | None) -> dict:
    return {
        "product_id": product_id,
        "price": price,
        "quantity": 1,
        "cart_total": cart_total,
    }


FIRST_RUN_EVENTS = [
    event("e01", 0, "page_view", **_make_session_fields(1, "search"), product_id=""),
    event(
        "e02",
        5,
        "view_item",
        **_make_session_fields(1, "search"),
        **_make_line_item("P1", 10, 0),
    ),
    event(
        "e03",
        10,
        "add_to_cart",
        **_make_session_fields(1, "search"),
        **_make_line_item("P1", 10, 20),
    ),
    event(
        "e04",
        15,
        "begin_checkout",
        **_make_session_fields(1, "search"),
        **_make_line_item("P1", 10, 20),
    ),
    event(
        "e05",
        20,
        "purchase",
        **_make_session_fields(1, "search"),
        **_make_line_item("P1", 10, 20),
        transaction_id="t",
    ),
    event(
        "e05",
        21,
        "purchase",
        **_make_session_fields(1, "search"),
        **_make_line_item("P1", 10, 20),
        transaction_id="t",
    ),
    event("e06", 25, "page_view", **_make_session_fields(2, "mail"))
    | {"user_id": None},
    event(
        "e07",
        30,
        "view_item",
        **_make_session_fields(2, "mail"),
        **_make_line_item("P2", 50, None),
    ),
    event(
        "e08",
        35,
        "add_to_cart",
        **_make_session_fields(2, "mail"),
        **_make_line_item("P2", 50, 50),
    ),
    event(
        "e09",
        40,
        "begin_checkout",
        **_make_session_fields(2, "mail"),
        **_make_line_item("P2", 50, 50),
    ),
    event("e09", 41, "begin_checkout", **_make_session_fields(2, "mail"))
    | {"session_id": None},
    event(
        "e10",
        60,
        "purchase",
        **_make_session_fields(2, "mail"),
        **_make_line_item("P2", 50, 50),
        transaction_id="t",
    ),
]
SECOND_RUN_EVENTS = [
    event("e11", 60, "page_view", **_make_session_fields(3, "direct")),
    event("e12", 120, "page_view", **_make_session_fields(4, "video", "u1")),
    event(
        "e13",
        125,
        "view_item",
        **_make_session_fields(4, "video", "u1"),
        **_make_line_item("P1", 12.5, 0),
    ),
]


@pytest.fixture
def shop(spark, tmp_path) -> tuple[Lake, Warehouse]:
    """Return a lake and warehouse after the first refresh."""
    lake = Lake(spark, f"{tmp_path}/lake")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    store_deliveries(lake, make_deliveries_df(spark, FIRST_RUN_EVENTS))
    assert not refresh(lake, warehouse, at(1800)).failed
    return lake, warehouse


def contents(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.models().items()
    }


def assert_second_run(warehouse: Warehouse) -> None:
    # e11 is skipped because its timestamp equals the high-water mark. The first session is
    # excluded from the funnel because its client_id is no longer the user's current one.
    expected_ids = [f"e{n:02}" for n in (1, 2, 3, 4, 5, 8, 10, 12, 13)]
    assert collect_sorted_rows(warehouse.fact_events.read(), "event_id") == [
        (event_id,) for event_id in expected_ids
    ]
    assert collect_sorted_rows(warehouse.fact_purchases.read(), "event_id") == [
        ("e05",),
        ("e10",),
    ]
    assert collect_sorted_rows(warehouse.funnel.read()) == [
        ("mail", 1, 0, 1, 1),
        ("video", 1, 1, 0, 0),
    ]
    assert_same_rows(
        warehouse.dim_products.read().select(
            "product_id", "price", "valid_from", "valid_to"
        ),
        [
            ("P1", 10.0, at(1800), at(3600)),
            ("P1", 12.5, at(3600), None),
            ("P2", 50.0, at(1800), None),
        ],
    )
    assert (warehouse.dim_user.read().count(), warehouse.current_users().count()) == (
        4,
        3,
    )


def test_refresh_loads_incrementally_and_is_idempotent(spark, shop):
    lake, warehouse = shop
    assert spark.sql("SELECT * FROM stg_events").count() == 7
    assert collect_sorted_rows(warehouse.funnel.read()) == [
        ("mail", 1, 0, 1, 1),
        ("search", 1, 1, 1, 1),
    ]
    store_deliveries(lake, make_deliveries_df(spark, SECOND_RUN_EVENTS))
    report = refresh(lake, warehouse, at(3600))
    assert (report.rows_changed["dim_products"], report.rows_changed["dim_user"]) == (
        1,
        1,
    )
    assert_second_run(warehouse)
    before = contents(warehouse)
    refresh(lake, warehouse, at(5400))
    assert contents(warehouse) == before
    assert warehouse.check_results.read().count() == 3 * 24


@pytest.mark.parametrize(
    "broken", ["dim_user", "fact_events", "mart_conversion_funnel"]
)
def test_refresh_can_be_rerun_after_commit_failure(spark, shop, monkeypatch, broken):
    lake, warehouse = shop
    store_deliveries(lake, make_deliveries_df(spark, SECOND_RUN_EVENTS))
    before = contents(warehouse)
    original_publish = Table.publish

    def publish_or_fail(table, *args, **kwargs):
        if table.path.endswith(broken):
            raise ConnectionError("storage is away")
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "publish", publish_or_fail)
        refresh(lake, warehouse, at(3600))
    assert contents(warehouse)[broken] == before[broken]
    refresh(lake, warehouse, at(3600))
    assert_second_run(warehouse)


def test_failed_check_skips_marts_and_keeps_committed_writes(spark, shop):
    lake, warehouse = shop
    before = contents(warehouse)
    store_deliveries(
        lake, make_deliveries_df(spark, [event("e20", 200, client_id=None)])
    )
    report = refresh(lake, warehouse, at(3600))
    assert report.failed and report.layers == ["staging", "dimensions"]
    assert (
        report.count_checks("stg_events", "warn")
        == report.count_checks("dim_user", "fail")
        == 1
    )
    assert report.count_checks("fact_events", "fail") is None
    changed_tables = {
        name for name, rows in contents(warehouse).items() if rows != before[name]
    }
    assert changed_tables == {"dim_user"}


def test_staging_scans_only_new_folders_and_includes_late_events(
    spark, tmp_path, monkeypatch
):
    def make_purchase(event_id: str, day: int, index: int) -> dict:
        fields = (
            _make_session_fields(index, "mail")
            | _make_line_item(f"P{index}", 5, 5)
            | {"transaction_id": "t"}
        )
        return event(event_id, day * DAY.total_seconds(), "purchase", **fields)

    lake = Lake(spark, f"{tmp_path}/lake")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    first_batch = [
        make_purchase("old", 0, 1),
        make_purchase("again", 1, 2),
        make_purchase("lost", 2, 3),
        make_purchase("mark", 20, 4),
    ]
    second_batch = [
        make_purchase("15 days late", 5, 5),
        make_purchase("again", 21, 2),
        make_purchase("mark", 1, 6),
    ]
    second_batch.append(make_purchase("lost", 21, 3) | {"session_id": None})
    store_deliveries(lake, make_deliveries_df(spark, first_batch))
    refresh(lake, warehouse, START + 21 * DAY)
    old_folders = lake.clean.folders()
    unaffected_folders = warehouse.newest_copies.folders(["2024-01-01"])
    store_deliveries(lake, make_deliveries_df(spark, second_batch))
    expected = collect_sorted_rows(stage_events(lake.clean.read()))
    original_read = lake.clean.read
    scanned = []
    with monkeypatch.context() as patch:
        patch.setattr(
            lake.clean,
            "read",
            lambda folders: scanned.extend(folders) or original_read(folders),
        )
        refresh(lake, warehouse, START + 22 * DAY)
    assert scanned and not set(scanned) & set(old_folders)
    assert warehouse.newest_copies.folders(["2024-01-01"]) == unaffected_folders
    assert collect_sorted_rows(spark.table("stg_events")) == expected
    assert ("u5",) in collect_sorted_rows(warehouse.dim_user.read(), "user_id")
    assert ("P5",) in collect_sorted_rows(warehouse.dim_products.read(), "product_id")
    assert compact(lake.clean)
    refresh(lake, warehouse, START + 23 * DAY)
    assert collect_sorted_rows(spark.table("stg_events")) == expected


def test_batch_committed_during_refresh_is_deferred_to_next_run(
    spark, shop, monkeypatch
):
    lake, warehouse = shop
    before = contents(warehouse)
    original_write = warehouse.dim_user.write

    def commit_batch_then_write(df):
        store_deliveries(lake, make_deliveries_df(spark, SECOND_RUN_EVENTS))
        return original_write(df)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.dim_user, "write", commit_batch_then_write)
        assert not refresh(lake, warehouse, at(2700)).failed
    assert contents(warehouse) == before
    refresh(lake, warehouse, at(3600))
    assert_second_run(warehouse)


def test_refresh_can_be_rerun_after_rollback(spark, shop):
    lake, warehouse = shop
    before = contents(warehouse)
    store_deliveries(lake, make_deliveries_df(spark, SECOND_RUN_EVENTS))
    refresh(lake, warehouse, at(3600))
    assert "fact_purchases" not in roll_back(warehouse, at(3600))
    assert contents(warehouse) == before
    folders = get_current_folders(warehouse)
    assert (
        roll_back(warehouse, at(3600)) == []
        and get_current_folders(warehouse) == folders
    )
    with pytest.raises(LookupError):
        roll_back(warehouse, at(1))
    refresh(lake, warehouse, at(3600))
    assert_second_run(warehouse)


def test_custom_check_warnings_do_not_fail_refresh(shop):
    price_check = Satisfies("dim_products", "price", "price < 20", severity="warn")
    report = refresh(
        *shop, at(3600), checks=[price_check, NotNull("fact_events", "client_id")]
    )
    outcomes = [(result.failures, result.status) for result in report.results]
    assert outcomes == [(1, "warn"), (0, "pass")]
    assert not report.failed
