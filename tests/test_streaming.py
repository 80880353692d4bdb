"""Test the streaming jobs across micro-batches, restarts and failures."""

import time
from datetime import timedelta
from itertools import count, islice, product
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from aisleflow.functions.events import event_time
from aisleflow.plain_sql import get_plain_sql
from aisleflow.plans.continuous import on_the_clock
from aisleflow.sources.dataset import read_table
from aisleflow.sources.lake import Lake
from aisleflow.sources.table import MicroBatch, Table
from aisleflow.sources.topic import read_file_topic, replay_in_parts
from aisleflow.streaming import ingest, live_tables, queries, windows
from aisleflow.streaming.runner import StreamRun, await_all
from aisleflow.streaming.watermark import read_late_row_watermark
from aisleflow.warehouse.dimensions import get_current_versions
from aisleflow.warehouse.inputs import deliveries
from tests import shops
from tests.support import (
    assert_same_rows,
    at,
    connect,
    make_deliveries_df,
    event,
    collect_sorted_rows,
)

# Both cutoffs fall mid-session, so state must be restored after each restart.
BATCH_CUTOFFS = [
    shops.BASE_TIMESTAMPS[2] + timedelta(minutes=16),
    shops.BASE_TIMESTAMPS[4] + timedelta(minutes=31),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return shops.write_dataset(
        tmp_path_factory.mktemp("shop"), shops.generate_edge_case_dataset(seed=2)
    )


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoints")


@pytest.fixture
def topic(spark, tmp_path):
    path = f"{tmp_path}/topic"

    def send(*rows: dict) -> None:
        make_deliveries_df(spark, rows).coalesce(1).write.mode("append").parquet(path)

    return SimpleNamespace(
        path=path,
        send=send,
        read=lambda **options: read_file_topic(spark, path, **options),
    )


def run_with_injected_crashes(events_df, topic, start_queries, monkeypatch) -> None:
    """Replay events in three parts: crash before a commit, crash after one, then run normally."""
    original_publish = Table.publish

    def inject_crash(*args, **kwargs):
        if part_index == 1:
            original_publish(*args, **kwargs)
        raise ConnectionError("the job dies here")

    for part_index in replay_in_parts(events_df, topic.path, BATCH_CUTOFFS):
        if part_index < 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "publish", inject_crash)
                await_all(*start_queries())
        await_all(*start_queries())


def get_expected_rows(query, dataset: str) -> list[tuple]:
    return connect(dataset).execute(get_plain_sql(query)).fetchall()


@pytest.mark.parametrize(
    "job, columns, query",
    [
        (windows.start_visits, windows.VISITS, queries.stream_gap_sessions),
        (
            windows.start_cart_reminders,
            windows.REMINDERS,
            queries.stream_cart_reminders,
        ),
        (
            windows.start_checkout_matches,
            windows.CHECKOUT_MATCHES,
            queries.stream_checkout_matches,
        ),
        (
            windows.start_trending_products,
            windows.TRENDING,
            queries.stream_trending_products,
        ),
    ],
    ids=["visits", "reminders", "checkouts", "trending"],
)
def test_windowed_jobs_recover_from_crashes_and_evict_state(
    spark, shop, topic, run, tmp_path, monkeypatch, job, columns, query
):
    table = Table(spark, f"{tmp_path}/table", columns)
    in_order_df = deliveries(spark, shop).withColumn("arrived_at", event_time())
    run_with_injected_crashes(
        in_order_df, topic, lambda: [job(topic.read(), table, run)], monkeypatch
    )
    assert_same_rows(table.read(), get_expected_rows(query, shop))
    topic.send(event("two years on", 2 * 366 * 86_400, "page_view", user_id=None))
    final_query = job(topic.read(), table, run)
    await_all(final_query)
    assert [
        state.numRowsTotal for state in final_query.lastProgress.stateOperators
    ] == [0]


def test_ingest_recovers_from_crashes(spark, shop, topic, run, tmp_path, monkeypatch):
    lake = Lake(spark, f"{tmp_path}/lake")
    in_order_df = deliveries(spark, shop).withColumn("arrived_at", event_time())
    run_with_injected_crashes(
        in_order_df,
        topic,
        lambda: ingest.start_ingest(topic.read(), lake, run),
        monkeypatch,
    )
    assert_same_rows(
        lake.totals(), get_expected_rows(queries.ingest_event_stream, shop)
    )


@pytest.mark.parametrize(
    "name", ["first_copies", "current_users", "one_bucket", "funnel"]
)
def test_live_tables_recover_from_crashes_and_accept_late_rows(
    spark, shop, topic, run, tmp_path, monkeypatch, name
):
    path = f"{tmp_path}/table"
    users_df = get_current_versions(read_table(spark, shop, "user_versions"))
    target, job, query = {
        "first_copies": (
            Table(spark, path, live_tables.DEDUPLICATED_EVENTS),
            live_tables.start_first_copies,
            queries.stream_dedup_events,
        ),
        "current_users": (
            live_tables.CurrentUsers(spark, path),
            lambda events_df, table, run: table.start(events_df, run),
            queries.stream_current_users,
        ),
        "one_bucket": (
            live_tables.CurrentUsers(spark, path, buckets=1),
            lambda events_df, table, run: table.start(events_df, run),
            queries.stream_current_users,
        ),
        "funnel": (
            live_tables.LiveFunnel(spark, path),
            lambda events_df, funnel, run: funnel.start(events_df, users_df, run),
            queries.stream_live_funnel,
        ),
    }[name]
    run_with_injected_crashes(
        deliveries(spark, shop),
        topic,
        lambda: [job(topic.read(), target, run)],
        monkeypatch,
    )
    assert_same_rows(target.read(), get_expected_rows(query, shop))


def test_checkout_burst_is_distributed_across_state_partitions(spark, topic, tmp_path):
    event_names = ("begin_checkout", "purchase")
    topic.send(*[event(f"e{n}", 0, event_names[n % 2]) for n in range(120)])
    table = Table(spark, f"{tmp_path}/table", windows.CHECKOUT_MATCHES)
    run = StreamRun(f"{tmp_path}/checkpoints", state_partitions=8)
    await_all(windows.start_checkout_matches(topic.read(), table, run))
    expected_pairs = product(range(0, 120, 2), range(1, 120, 2))
    assert_same_rows(
        table.read().select("checkout_offset", "purchase_offset"), expected_pairs
    )
    assert table.files().agg(F.max("row_count")).first()[0] < 60 * 60 / 2


def test_events_are_deduplicated_within_and_across_batches(spark, topic, run, tmp_path):
    offsets = count()
    for batch in ("aa", "ab", "bbac"):
        topic.send(
            *[event(event_id, 0, log_offset=next(offsets)) for event_id in batch]
        )
    table = Table(spark, f"{tmp_path}/table", live_tables.DEDUPLICATED_EVENTS)
    await_all(live_tables.start_first_copies(topic.read(files_per_batch=1), table, run))
    assert collect_sorted_rows(table.read(), "event_id", "log_offset") == [
        ("a", 0),
        ("b", 3),
        ("c", 7),
    ]


def test_purchase_is_either_aggregated_or_routed_to_late_table(
    spark, topic, run, tmp_path
):
    # One row per batch. The view at second 81 advances the watermark past the first minute, even
    # though it is not a purchase. Spark still accepts rows in the batch that closes that window,
    # then drops the purchase at second 50.
    for second, cart_total in [
        (10, 1),
        (79, 0),
        (30, 2),
        (81, 0),
        (40, 4),
        (90, 0),
        (50, 8),
        (200, 0),
    ]:
        event_name = "purchase" if cart_total else "view_item"
        topic.send(event(f"e{second}", second, event_name, cart_total=cart_total))
    lake = Lake(spark, f"{tmp_path}/lake")
    await_all(
        *ingest.start_ingest(topic.read(files_per_batch=1), lake, run, keep_late=True)
    )
    assert collect_sorted_rows(lake.revenue.read()) == [
        (at(0), at(60), "u1", 7.0, "2024-01-01")
    ]
    assert collect_sorted_rows(
        lake.late_purchases.read(), "event_id", "watermark_time"
    ) == [("e50", at(61))]
    assert lake.clean.read().count() == 8


def test_output_files_respect_row_limit_and_are_compressed(spark, topic, run, tmp_path):
    topic.send(*[event(f"e{n}", n) for n in range(25)])
    lake = Lake(spark, f"{tmp_path}/lake", max_file_rows=10)
    await_all(ingest.land_clean(topic.read(), lake, run))
    files = collect_sorted_rows(lake.clean.files(), "file_path", "row_count")
    assert sorted(row_count for _, row_count in files) == [5, 10, 10]
    assert all(file_path.endswith(".snappy.parquet") for file_path, _ in files)


def test_query_failure_stops_all_queries(spark, topic, tmp_path):
    topic.send(event("e", 0))
    live_run = StreamRun(f"{tmp_path}/checkpoints", timedelta(seconds=1))
    lake = Lake(spark, f"{tmp_path}/lake")
    failing_df = topic.read().withColumn(
        "user_id", raise_error(lit("broken")).cast("string")
    )
    with pytest.raises(StreamingQueryException):
        await_all(
            ingest.land_clean(topic.read(), lake, live_run),
            ingest.land_dead_letters(failing_df, lake, live_run),
        )
    assert not spark.streams.active


def test_starting_query_preserves_session_config(spark, topic, run, tmp_path):
    topic.send(event("e", 0))
    conf_before = spark.conf.getAll
    await_all(ingest.land_revenue(topic.read(), Lake(spark, f"{tmp_path}/lake"), run))
    assert spark.conf.getAll == conf_before


def test_schedule_skips_missed_runs_and_stops_with_ingest():
    query = SimpleNamespace(isActive=True)
    schedule = on_the_clock([query], period=timedelta(seconds=1))
    first_tick = next(schedule)
    time.sleep(2.1)
    assert first_tick.microsecond == 0 and next(schedule) - first_tick >= timedelta(
        seconds=2
    )
    query.isActive = False
    assert list(islice(schedule, 1)) == []


def test_current_users_table_is_correct_after_each_batch(spark, topic, tmp_path):
    current_users = live_tables.CurrentUsers(spark, str(tmp_path))
    previous_folders = set()
    run = StreamRun(f"{tmp_path}/checkpoints", state_partitions=2)
    for batch_id in range(3):
        topic.send(event(f"e{batch_id}", batch_id, user_id=f"u{batch_id}"))
        await_all(query := current_users.start(topic.read(), run))
        assert collect_sorted_rows(current_users.users.read(), "user_id") == [
            (f"u{n}",) for n in range(batch_id + 1)
        ]
        assert len(set(current_users.users.folders()) - previous_folders) == 1
        previous_folders = set(current_users.users.folders())
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2


def test_funnel_batch_reads_bounded_number_of_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "MAX_FOLDERS_PER_DATE", 3)
    funnel = live_tables.LiveFunnel(spark, str(tmp_path))
    utm_sources_df = spark.sql("SELECT 'c1' AS client_id, 'mail' AS utm_source")
    for batch_id in range(7):
        events_df = make_deliveries_df(
            spark, [event("e", batch_id, session_id=f"s{batch_id % 4}")]
        )
        events_df = events_df.withColumn("event_date", lit("2024-01-01"))
        funnel.add(events_df, utm_sources_df, MicroBatch("query", batch_id))
        assert len(funnel.sessions.read().inputFiles()) < 3
    assert collect_sorted_rows(
        funnel.read(), "total_sessions", "sessions_with_views"
    ) == [(4, 4)]


def test_rejects_unknown_offset_log_version(spark, tmp_path):
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets" / "0").write_text("v9\n{}")
    with pytest.raises(ValueError, match="version 'v9'"):
        read_late_row_watermark(spark, str(tmp_path), 1)
