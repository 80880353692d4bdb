"""Test table storage, upserts and data lake maintenance."""

import json
import os
from dataclasses import replace
from datetime import date
from functools import partial
from math import ceil
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from aisleflow import schema
from aisleflow.operators.upsert import upsert
from aisleflow.plans import maintenance
from aisleflow.plans.dead_letters import replay_dead_letters
from aisleflow.plans.export import PlainExport
from aisleflow.plans.queries import compact_lake, measure_lake_storage
from aisleflow.schema import LONG, TEXT, record
from aisleflow.session import run_in_parallel, create_small_dataframe
from aisleflow.sources.files import ConflictingWrite
from aisleflow.sources.intake import store_deliveries
from aisleflow.sources.lake import Lake, read_dates
from aisleflow.sources.scratch import materialize, scratch_root
from aisleflow.sources.table import MAX_SCANS, MAX_OPEN_FILES, MicroBatch, Table
from aisleflow.warehouse import dimensions, facts
from aisleflow.warehouse.tables import Warehouse
from tests.support import (
    ask,
    assert_same_rows,
    at,
    make_deliveries_df,
    event,
    collect_sorted_rows,
    make_staged_df,
)

NUMBERS_SCHEMA = record(day=TEXT, n=LONG)
SECONDS_PER_DAY = 86_400


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path), NUMBERS_SCHEMA, "day", max_file_rows=10)


@pytest.fixture
def numbers(spark):
    return lambda *rows: create_small_dataframe(spark, rows, NUMBERS_SCHEMA)


def test_missing_table_reads_as_empty(table):
    assert table.read().schema == NUMBERS_SCHEMA and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table, numbers):
    table.append(numbers(("a", 1)))
    failing_df = table.read().withColumn(
        "n", raise_error(lit("disk full")).cast("long")
    )
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(failing_df)
    uncommitted_folders = table.write(numbers(("a", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.unused_paths() == [
        f"{table.path}/{folder}" for folder in uncommitted_folders
    ]


def test_reader_keeps_snapshot_during_overwrite(table, numbers):
    table.append(numbers(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("n", col("n") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_overwrite_partitions_replaces_only_written_partitions(table, numbers):
    table.append(numbers(("a=/ %*", 1), ("007", 2), (None, 3)))
    table.overwrite_partitions(numbers(("a=/ %*", 4), (None, 5)))
    assert_same_rows(table.read(), [("a=/ %*", 4), ("007", 2), (None, 5)])


@pytest.mark.parametrize("rebalance, arranged", [(False, False), (True, True)])
def test_unshuffled_rows_are_written_without_buffering(
    spark, tmp_path, rebalance, arranged
):
    def add_open_file_count(batches):
        for batch in batches:
            yield batch.assign(n=len(list(tmp_path.rglob("*.parquet"))))

    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA, "day", rebalance=rebalance)
    df = spark.range(0, 2_000_000, 1, 1).selectExpr("string(id % 3) AS day", "id AS n")
    table.publish(
        table.write(df.mapInPandas(add_open_file_count, NUMBERS_SCHEMA), arranged)
    )
    assert collect_sorted_rows(table.read().agg(count("*"), F.max("n"))) == [
        (2_000_000, 3)
    ]


def test_task_writes_all_partitions_when_they_exceed_max_open_files(spark, table):
    days = 2 * MAX_OPEN_FILES
    session_state_before = spark.conf.getAll, spark.catalog.listTables()
    df = spark.range(0, 15 * days, 1, 1).selectExpr(
        f"string(id % {days}) AS day", "id AS n"
    )
    table.publish(table.write(df, arranged=True))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(table.files(), "row_count") == collect_sorted_rows(
        [(10,), (5,)] * days
    )
    assert (spark.conf.getAll, spark.catalog.listTables()) == session_state_before


@pytest.mark.parametrize("days", [3, 2 * MAX_OPEN_FILES, MAX_SCANS * MAX_OPEN_FILES])
def test_load_appends_all_rows_in_single_commit(table, numbers, days):
    rows = [(day, 1) for day in (None, "", "a=/ %*", *map(str, range(days)))] * 2
    table.append(numbers(("0", 0)))
    table.load(materialize(numbers(*rows).coalesce(1)))
    assert_same_rows(table.read(), [("0", 0), *[(day or None, n) for day, n in rows]])
    assert table.version().number == 2


def test_empty_load_adds_no_rows(table, numbers):
    table.load(numbers())
    assert table.read().isEmpty()


def test_micro_batch_append_is_idempotent_per_query(table, numbers):
    for query_id, batch_id in [
        ("first", 0),
        ("first", 0),
        ("first", 1),
        ("second", 0),
        ("first", 1),
    ]:
        table.append(numbers((query_id, batch_id)), MicroBatch(query_id, batch_id))
    assert collect_sorted_rows(table.read()) == [
        ("first", 0),
        ("first", 1),
        ("second", 0),
    ]


def test_concurrent_appends_all_commit(spark, table, numbers):
    run_in_parallel(
        spark, *[partial(table.append, numbers(("a", n))) for n in range(12)]
    )
    assert table.read().count() == table.version().number == 12


def test_replace_keeps_concurrent_appends_and_rejects_conflicting_rewrite(
    table, numbers
):
    table.append(numbers(("a", 1)))
    original_folders = table.folders()
    table.append(numbers(("a", 2)))
    table.replace(original_folders, numbers(("a", 10)))
    with pytest.raises(ConflictingWrite):
        table.replace(original_folders, numbers(("a", 100)))
    assert_same_rows(table.read(), [("a", 2), ("a", 10)])


def test_upsert_rewrites_only_folders_with_matching_keys(table, numbers):
    table.append(numbers(("a", 1)))
    unaffected_folders = table.folders()
    table.append(numbers(("a", 2), ("a", 3), (None, 4)))
    assert upsert(table, numbers(("b", 2), ("b", 4), ("b", 5)), "n") == 2
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 3),
        ("b", 2),
        ("b", 4),
        ("b", 5),
    ]
    assert set(unaffected_folders) < set(table.folders())


def test_compaction_rewrites_only_fragmented_partitions(table, numbers):
    table.append(numbers(("tidy", 0)))
    for batch_id in range(20):
        table.append(numbers(*[("hot", n % 3) for n in range(5)], ("small", batch_id)))
    rows_before = collect_sorted_rows(table.read())
    compact_folders = table.folders(["tidy"])
    assert maintenance.compact(table) == ["hot", "small"]
    assert (
        collect_sorted_rows(table.read()) == rows_before
        and table.folders(["tidy"]) == compact_folders
    )
    assert maintenance.compact(table) == []


def test_compaction_rewrites_large_partitions_in_separate_jobs(
    table, numbers, monkeypatch
):
    monkeypatch.setattr(maintenance, "OWN_JOB_ROWS", 10)
    for batch_id in range(12):
        table.append(
            numbers(
                *[("a", n) for n in range(4)],
                (None, batch_id),
                (f"b{batch_id % 2}", batch_id),
            )
        )
    rows_before = collect_sorted_rows(table.read())
    assert maintenance.compact(table) == [None, "a", "b0", "b1"]
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.files().select("write").distinct().count() == 3
    assert maintenance.compact(table) == []


def test_compaction_skips_already_compact_folders(table, numbers):
    table.append(numbers(*[("a", n) for n in range(20)]))
    compact_folders = table.folders()
    for n in range(5):
        table.append(numbers(("a", n), (None, n)))
    rows_before = collect_sorted_rows(table.read())
    assert maintenance.compact(table) == [None, "a"]
    assert collect_sorted_rows(table.read()) == rows_before and set(
        compact_folders
    ) < set(table.folders())
    layout_df = table.files().select("partition", "row_count")
    assert_same_rows(layout_df, [("a", 10), ("a", 10), ("a", 5), (None, 5)])


def test_compaction_of_unpartitioned_table_drops_empty_batches(
    spark, tmp_path, numbers
):
    table = Table(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.append(numbers())
    assert maintenance.compact(table) == [None] and table.folders() == []
    for rows in [[("a", 1)], [], [("b", 2)]]:
        table.append(numbers(*rows))
    maintenance.compact(table)
    assert (
        collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
        and len(table.read().inputFiles()) == 1
    )


def test_table_sees_other_writers_commits_after_cached_version_expires(table, numbers):
    table.append(numbers(("a", 1)))
    other_writer = replace(table)
    for n in (2, 3):
        other_writer.append(numbers(("a", n)))
    for path in other_writer.unused_paths():
        Path(path).unlink()
    table.append(numbers(("a", 4)))
    assert collect_sorted_rows(other_writer.read(), "n") == [(1,), (2,), (3,), (4,)]


def test_storage_footprint_matches_file_sizes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [event("é", 0, page_url='"\n'), event("e", 1)]
    for row in rows:
        store_deliveries(lake, make_deliveries_df(spark, [row]))
    parquet_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("clean/*/*/*.parquet")
    )
    records = [{name: row.get(name) for name in schema.EVENT_FIELDS} for row in rows]
    lines = [
        json.dumps(values, separators=(",", ":"), ensure_ascii=False)
        for values in records
    ]
    json_bytes = len("\n".join([*lines, ""]).encode())
    expected = [
        ("2024-01-01", 2, 2, parquet_bytes, json_bytes, 1 - parquet_bytes / json_bytes)
    ]
    assert_same_rows(maintenance.measure_storage_footprint(lake.clean), expected)


def test_storage_footprint_covers_every_date(spark, dataset):
    expected_sql = (
        "SELECT strftime(event_time, '%Y-%m-%d'), count(*) FROM clean GROUP BY ALL"
    )
    result_df = measure_lake_storage(spark, dataset).select("event_date", "row_count")
    assert_same_rows(result_df, ask(dataset, expected_sql))


def test_compact_lake(spark, dataset):
    result = compact_lake(spark, dataset).collect()
    expected_sql = "SELECT event_time::DATE, count(*), count(DISTINCT event_id) FROM clean GROUP BY ALL"
    assert_same_rows([row[:3] for row in result], ask(dataset, expected_sql))
    for row in result:
        min_files = ceil(row.row_count / 5000)
        assert min_files <= row.file_count < 2 * min_files and row.max_file_rows <= 5000


def test_read_dates_prunes_partitions_outside_range(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    end_of_day_events = [event(f"e{n}", n * SECONDS_PER_DAY - 0.001) for n in range(5)]
    store_deliveries(lake, make_deliveries_df(spark, end_of_day_events))
    files = read_dates(lake.clean, date(2024, 1, 1), date(2024, 1, 2)).inputFiles()
    folders = {Path(file).parent.name for file in files}
    assert folders == {"event_date=2024-01-01", "event_date=2024-01-02"}


def test_fact_load_uses_high_water_mark_and_rewrites_only_affected_dates(
    spark, tmp_path
):
    def load(*rows):
        return facts.load_events(table, make_deliveries_df(spark, rows))

    table = Warehouse(spark, str(tmp_path)).fact_events
    load()
    assert load(event("moves", 0), event("stays", SECONDS_PER_DAY)) == 0
    unaffected_folders = table.folders(["2024-01-02"])
    next_batch = [
        event("moves", 0),
        event("moves", 2 * SECONDS_PER_DAY),
        event("ties", SECONDS_PER_DAY),
        event("late", 5),
    ]
    next_facts_df = facts.event_facts(make_staged_df(spark, next_batch))
    assert load(*next_batch) == 1
    stored_rows = collect_sorted_rows(table.read(), "event_id", "event_time")
    assert stored_rows == [
        ("moves", at(2 * SECONDS_PER_DAY)),
        ("stays", at(SECONDS_PER_DAY)),
    ]
    assert table.folders(["2024-01-01", "2024-01-02"]) == unaffected_folders
    assert collect_sorted_rows(facts.reconcile_facts(table, next_facts_df)) == [
        ("late", "added"),
        ("ties", "added"),
    ]
    assert (
        facts.reconcile_facts(table, next_facts_df).isEmpty()
        and table.read().count() == 4
    )


def test_snapshot_is_null_safe_and_does_not_rewrite_closed_versions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).dim_products

    def run_snapshot(run_time: int, *prices: float | None) -> int:
        rows = [
            event(f"e{n}", n, product_id="p", price=price)
            for n, price in enumerate(prices)
        ]
        return dimensions.snapshot(
            table, make_staged_df(spark, rows), dimensions.PRODUCTS, at(run_time)
        )

    assert [run_snapshot(100, None), run_snapshot(200, 10.0)] == [0, 1]
    closed_folders = table.folders([dimensions.CLOSED])
    assert [run_snapshot(300, 12.0, 10.0), run_snapshot(400)] == [0, 0]
    assert table.folders([dimensions.CLOSED]) == closed_folders
    history_df = table.read().select("price", "valid_from", "valid_to")
    assert_same_rows(history_df, [(None, at(100), at(200)), (10.0, at(200), None)])


def test_snapshot_retry_with_newer_events_does_not_add_version(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).dim_products
    for run_time, price in [(100, 10.0), (100, 12.0), (200, 12.0)]:
        staged_df = make_staged_df(spark, [event("e", 0, product_id="p", price=price)])
        dimensions.snapshot(table, staged_df, dimensions.PRODUCTS, at(run_time))
    history_df = table.read().select("price", "valid_from", "valid_to")
    assert_same_rows(history_df, [(10.0, at(100), at(200)), (12.0, at(200), None)])


def test_revenue_backfill_overwrites_only_input_dates(spark, tmp_path):
    revenue = Lake(spark, str(tmp_path)).revenue

    def backfill(*purchases: tuple[int, float]) -> None:
        rows = [
            event("e", second, "purchase", cart_total=amount)
            for second, amount in purchases
        ]
        maintenance.backfill_revenue(make_deliveries_df(spark, rows), revenue)

    backfill((0, 1.0), (SECONDS_PER_DAY, 2.0))
    for _ in range(2):
        backfill((SECONDS_PER_DAY, 2.0), (SECONDS_PER_DAY + 59, 4.0))
    totals = collect_sorted_rows(revenue.read(), "event_date", "total_revenue")
    assert totals == [("2024-01-01", 1.0), ("2024-01-02", 6.0)]
    maintenance.backfill_revenue(
        make_deliveries_df(spark, [event("no purchase", SECONDS_PER_DAY)]), revenue
    )
    assert collect_sorted_rows(revenue.read(), "event_date") == [("2024-01-01",)]


def test_dead_letters_are_replayed_once_and_not_used_for_imputation(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rows = [
        event("donor", 0, cart_total=5.0),
        event("no user", 10, user_id=None, cart_total=9.0),
        event("addition", 20, "add_to_cart", cart_total=None),
    ]
    store_deliveries(lake, make_deliveries_df(spark, rows))
    replay_dead_letters(lake)
    version = lake.clean.version()
    replay_dead_letters(lake)
    assert lake.clean.version() == version
    store_deliveries(
        lake, make_deliveries_df(spark, [event("no cart", 30, cart_total=None)], 3)
    )
    replay_dead_letters(lake)
    assert_same_rows(
        lake.clean.read().select("event_id", "user_id", "cart_total", "replayed"),
        [
            ("donor", "u1", 5.0, False),
            ("no user", "u1", 9.0, True),
            ("no cart", "u1", 5.0, True),
        ],
    )
    assert collect_sorted_rows(lake.dead_letters.read(), "event_id") == [("addition",)]
    assert lake.dead_letters.read().schema == schema.DEAD_LETTER_LAKE


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_rejects_concurrent_writer_when_rename_would_overwrite(
    table, numbers, tmp_path
):
    table.append(numbers(("a", 1)))
    conflicting_draft = tmp_path / "_drafts" / "for_version-000000000002.json-rival"
    conflicting_draft.write_text("{}")
    written_folders = table.write(numbers(("a", 2)))
    with pytest.raises(ConflictingWrite, match="Another writer"):
        table.publish(written_folders)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    os.utime(conflicting_draft, (0, 0))
    table.publish(written_folders)
    assert (
        collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
        and conflicting_draft.exists()
    )


def test_external_parquet_reader_sees_each_exported_row_once(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).fact_events
    path = f"{tmp_path}/plain"
    facts.load_events(
        table,
        make_deliveries_df(spark, [event("moves", 0), event("stays", SECONDS_PER_DAY)]),
    )
    export = PlainExport(table, path)
    assert len(export.update()) == 2
    facts.load_events(
        table, make_deliveries_df(spark, [event("moves", 2 * SECONDS_PER_DAY)])
    )
    assert export.update() == ["event_date=2024-01-03"] and export.update() == []
    exported_rows = duckdb.sql(
        f"SELECT event_id, event_time FROM '{path}/**/*.parquet'"
    ).fetchall()
    assert sorted(exported_rows) == [
        ("moves", at(2 * SECONDS_PER_DAY)),
        ("stays", at(SECONDS_PER_DAY)),
    ]
    with pytest.raises(FileExistsError):
        PlainExport(table, path)
