"""End-to-end CLI tests, from ingesting a topic directory to running a dashboard query."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from aisleflow.catalog import get_all_queries
from aisleflow.cli import main
from aisleflow.sources.dataset import read_table
from aisleflow.sources.intake import store_deliveries
from aisleflow.sources.lake import Lake
from aisleflow.warehouse.tables import Warehouse
from tests.support import at, make_deliveries_df, event, collect_sorted_rows


@pytest.fixture
def command(spark, tmp_path):
    return lambda command_line: main(
        command_line.replace("~", str(tmp_path)).split(" "), spark
    )


def test_ingest_refresh_and_maintenance_end_to_end(spark, command, tmp_path, capsys):
    order = {
        "product_id": "p",
        "price": 5.0,
        "quantity": 1,
        "transaction_id": "t",
        "cart_total": 5,
    }
    batches = [
        [
            event("e1", 10, "purchase", **order),
            event("e2", 300),
            event("e3", 20, user_id=None),
        ],
        [event("late", 15, "purchase", **order)],
    ]
    path_args = "--lake ~/lake --warehouse ~/warehouse"
    for i, batch in enumerate(batches):
        deliveries_df = make_deliveries_df(
            spark, [row | {"utm_source": "mail"} for row in batch], 10 * i
        )
        deliveries_df.write.mode("append").parquet(f"{tmp_path}/topic")
        assert (
            command(
                "ingest --source ~/topic --lake ~/lake --checkpoints ~/state --once"
            )
            == 0
        )
        assert command(f"refresh {path_args} --run-time 2024-01-01T0{i + 1}:00") == 0
    lake = Lake(spark, f"{tmp_path}/lake")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert collect_sorted_rows(lake.revenue.read(), "total_revenue") == [(5.0,)]
    assert warehouse.fact_events.read().count() == 2

    for command_line in [
        "replay-dead-letters --lake ~/lake",
        "compact --lake ~/lake",
        "backfill-revenue --lake ~/lake 2024-01-01 2024-01-01",
        "dedupe-revenue --lake ~/lake",
        f"repair-facts {path_args}",
        f"compact {path_args}",
        f"backfill-histories {path_args}",
        f"sql {path_args} TABLE\tfact_events --output ~/answer",
    ]:
        assert command(command_line) == 0
    assert collect_sorted_rows(lake.revenue.read(), "total_revenue") == [(10.0,)]
    assert len(lake.clean.read().inputFiles()) == 1
    assert spark.read.parquet(f"{tmp_path}/answer").count() == 4

    capsys.readouterr()
    command(f"unused-paths {path_args}")
    unused_paths = capsys.readouterr().out.split()
    tables = lake.tables() + warehouse.tables()
    active_files = [file for table in tables for file in table.read().inputFiles()]
    assert unused_paths and not [
        path for path in unused_paths for file in active_files if path in file
    ]


def test_continuous_ingest_runs_refresh_and_compaction(
    spark, command, tmp_path, monkeypatch
):
    def publish_event(offset_seconds: int) -> None:
        deliveries_df = make_deliveries_df(
            spark,
            [event(f"e{offset_seconds}", offset_seconds, utm_source="mail")],
            offset_seconds,
        )
        deliveries_df.write.mode("append").parquet(f"{tmp_path}/topic")

    def fake_scheduler(streaming_queries, clock):
        clean_query, *_ = streaming_queries
        clean_query.processAllAvailable()
        publish_event(1)
        clean_query.processAllAvailable()
        yield at(1800)

    monkeypatch.setattr("aisleflow.cli.CHECKPOINT_INTERVAL", timedelta(seconds=1))
    monkeypatch.setattr("aisleflow.plans.continuous.on_the_clock", fake_scheduler)
    publish_event(0)
    command(
        "ingest --source ~/topic --lake ~/lake --checkpoints ~/state --warehouse ~/warehouse"
    )
    assert Warehouse(spark, f"{tmp_path}/warehouse").fact_events.read().count() == 2
    assert collect_sorted_rows(
        Lake(spark, f"{tmp_path}/lake").clean.files(), "row_count"
    ) == [(2,)]
    assert not spark.streams.active


def test_failed_check_returns_nonzero_exit_code(spark, command, tmp_path, capsys):
    deliveries_df = make_deliveries_df(spark, [event("e", 0, client_id=None)])
    store_deliveries(Lake(spark, f"{tmp_path}/lake"), deliveries_df)
    assert command("refresh --lake ~/lake --warehouse ~/warehouse") == 1
    assert "fail: dim_user.client_id not_null 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name, option",
    [
        ("producer_payloads", "--json"),
        ("wire_frames", "--registry {}/wire_schemas.parquet"),
    ],
)
def test_json_and_avro_ingest_loses_no_messages(
    spark, command, data_root, tmp_path, name, option
):
    dataset = data_root / "sf0.001"
    messages_df = read_table(spark, str(dataset), name)
    messages_df.write.parquet(f"{tmp_path}/topic")
    decoder_args = option.format(dataset)
    command(
        f"ingest --source ~/topic --lake ~/lake --checkpoints ~/state --once {decoder_args}"
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    output_tables = [
        lake.clean,
        lake.dead_letters,
        lake.rejected_payloads,
        lake.rejected_frames,
    ]
    assert sum(table.read().count() for table in output_tables) == messages_df.count()


def test_restore_is_idempotent(spark, command, data_root, tmp_path):
    for _ in range(2):
        command(f"restore --dataset {data_root}/sf0.001 --warehouse ~/warehouse")
    exported_df = read_table(spark, f"{data_root}/sf0.001", "user_versions")
    assert collect_sorted_rows(
        Warehouse(spark, f"{tmp_path}/warehouse").dim_user.read()
    ) == collect_sorted_rows(exported_df)


def test_runs_query_by_name(command, data_root, capsys):
    command(f"query conversion_funnel --dataset {data_root}/sf0.001")
    assert "sessions_with_purchase" in capsys.readouterr().out


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.MULTILINE) == list(get_all_queries())
