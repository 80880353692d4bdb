"""Tests for JSON payload and Avro frame decoding. Malformed messages here are synthetic."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from aisleflow import schema
from aisleflow.functions.events import event_time
from aisleflow.plans.quarantine import replay_frames
from aisleflow.plans.queries import decode_payloads, quarantine_payloads
from aisleflow.quality.queries import monitor_schema_versions, profile_payload_fields
from aisleflow.schema import EVENT_FIELDS, REQUIRED_FIELDS
from aisleflow.sources import intake
from aisleflow.sources.avro_frames import OUTCOMES, decode_frames
from aisleflow.sources.dataset import read_table, stream_table
from aisleflow.sources.json_payloads import decode_objects, inspect_payloads
from aisleflow.sources.lake import Lake
from aisleflow.sources.topic import kafka_records_to_frames
from aisleflow.streaming.ingest import start_frame_ingest
from aisleflow.streaming.queries import ingest_wire_frames, replay_quarantined_frames
from aisleflow.streaming.revenue import aggregate_window_revenue
from aisleflow.streaming.runner import StreamRun, await_all
from aisleflow.streaming.watermark import WATERMARK_DELAY
from tests import avro
from tests.support import (
    START,
    ask,
    assert_same_rows,
    event,
    collect_sorted_rows,
    make_df,
)

REQUIRED_FIELDS_JSON = '"event_id": "e", "event_timestamp": 1, "event_name": "n"'
PAYLOADS = [
    "{%s}" % REQUIRED_FIELDS_JSON,
    ' \n{%s, "user_id": null, "extra": {"a": 1, "a": 2}}\t' % REQUIRED_FIELDS_JSON,
    '{%s, "cart_total": "error"}' % REQUIRED_FIELDS_JSON,
    '{%s, "cart_total": "NaN", "price": "24.99"}' % REQUIRED_FIELDS_JSON,
    '{%s, "cart_total": 7, "price": 1.5e2, "Price": "low"}' % REQUIRED_FIELDS_JSON,
    '{%s, "cart_total": 1e999, "price": 123456789012345678901234567890123456789012}'
    % REQUIRED_FIELDS_JSON,
    '{%s, "cart_total": 16777217, "price": 0.1000000000000000055511151231257827}'
    % REQUIRED_FIELDS_JSON,
    '{%s, "quantity": 2.0}' % REQUIRED_FIELDS_JSON,
    '{%s, "quantity": 1e1}' % REQUIRED_FIELDS_JSON,
    '{%s, "quantity": 2147483648}' % REQUIRED_FIELDS_JSON,
    '{%s, "quantity": -2147483648}' % REQUIRED_FIELDS_JSON,
    '{%s, "quantity": true}' % REQUIRED_FIELDS_JSON,
    '{%s, "event_timestamp": 9223372036854775808}' % REQUIRED_FIELDS_JSON,
    '{%s, "user_id": 5, "user_id": "last"}' % REQUIRED_FIELDS_JSON,
    '{%s, "event_id": null}' % REQUIRED_FIELDS_JSON,
    '{%s, "category": ["a"], "session_id": {"a": 1, "a": 2}}' % REQUIRED_FIELDS_JSON,
    '{%s, "page_url": "\\u00e9\\"\\\\\\n\\ud83d\\uded2", "categor\\u0079": ""}'
    % REQUIRED_FIELDS_JSON,
    '{%s, "seal": {"a": 1, "a": 2}, "corrupt": "x", "body": []}' % REQUIRED_FIELDS_JSON,
    '{%s, "digits": %s, "price": %s}'
    % (REQUIRED_FIELDS_JSON, "9" * 1_100, "0." + "1" * 1_100),
    '{%s, "deep": %s}' % (REQUIRED_FIELDS_JSON, "[" * 1_100 + "]" * 1_100),
    '{"app": {%s}}' % REQUIRED_FIELDS_JSON,
    "{}",
    "{} {}",
    "{},{}",
    '{},{"seal": 1}]}',
    "{} trailing",
    "{'event_id': 'e'}",
    '{"price": NaN}',
    '{"price": 01}',
    '{"a": 1,}',
    '{"page_url": "\\q"}',
    '{"page_url": "raw\nbreak"}',
    '{"event_id": "cut',
    "[{}]",
    '"text"',
    '""',
    "7",
    "null",
    " ",
    "",
    None,
]


def _coerce_or_none(value, field_type):
    if field_type == schema.TEXT:
        return value if type(value) is str else None
    if field_type == schema.FLOAT:
        with np.errstate(over="ignore"):
            return (
                float(np.float32(float(value))) if type(value) in (int, float) else None
            )
    limit = 2**31 if field_type == schema.INT else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def _reject_constant(name: str):
    raise ValueError(name)


def parse_reference_payload(payload: str | None) -> tuple[list, str | None, str | None]:
    """Return (field values, rejection reason, invalid field name) using Python's JSON parser."""
    try:
        parsed = json.loads(payload or "", parse_constant=_reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return [None] * len(EVENT_FIELDS), "malformed", None
    values = [
        _coerce_or_none(parsed.get(name), field_type)
        for name, field_type in EVENT_FIELDS.items()
    ]
    for name, value in zip(EVENT_FIELDS, values):
        if value is None and parsed.get(name) is not None:
            return values, "wrong_type", name
        if value is None and name in REQUIRED_FIELDS:
            return values, "missing_required", name
    return values, None, None


def test_edge_case_payloads_match_reference_parser(spark):
    payloads_df = make_df(
        spark, schema.PAYLOADS, [{"payload": text} for text in PAYLOADS]
    )
    result = collect_sorted_rows(
        inspect_payloads(payloads_df), "payload", *EVENT_FIELDS, "reason", "field_name"
    )
    expected = [(text, *parse_reference_payload(text)) for text in PAYLOADS]
    assert_same_rows(
        result, [(text, *values, *error) for text, values, *error in expected], 0
    )


def test_float_parsing_avoids_double_rounding(spark):
    midpoint = "1.000000059604644775390625"
    prices = {
        f"{midpoint}00001e0": 1 + 2**-23,
        f"{midpoint}00001": 1 + 2**-23,
        f"{midpoint}e0": 1.0,
    }
    expected = {'{"price": %s}' % literal: price for literal, price in prices.items()}
    payloads_df = make_df(
        spark, schema.PAYLOADS, [{"payload": text} for text in expected]
    )
    assert (
        dict(decode_objects(payloads_df).select("payload", "price").collect())
        == expected
    )


def test_payload_queries_match_reference_parser(spark, dataset):
    payloads = ask(dataset, "SELECT payload_id, payload FROM producer_payloads")
    parsed = [
        (payload_id, text, *parse_reference_payload(text))
        for payload_id, text in payloads
    ]
    assert_same_rows(
        decode_payloads(spark, dataset),
        [
            (payload_id, *values)
            for payload_id, _, values, reason, _ in parsed
            if reason != "malformed"
        ],
    )
    assert_same_rows(
        quarantine_payloads(spark, dataset),
        [
            (payload_id, text, reason, name)
            for payload_id, text, _, reason, name in parsed
            if reason
        ],
    )


@pytest.mark.parametrize("decode", [decode_objects, inspect_payloads])
def test_filters_do_not_duplicate_json_parsing(spark, decode):
    payloads_df = spark.range(1).selectExpr("string(id) AS payload")
    filtered_df = decode(payloads_df).filter("user_id IS NOT NULL AND price > quantity")
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toJSON()
        .count("JsonToStructs")
        == 1
    )


def test_payload_field_profile(spark, dataset):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
    }
    json_types |= {tuple: "object", type(None): "null"}
    sent_times = defaultdict(list)
    for sent_at, text in ask(dataset, "SELECT sent_at, payload FROM producer_payloads"):
        if parse_reference_payload(text)[1] != "malformed":
            for name, value in json.loads(text, object_pairs_hook=tuple):
                sent_times[name, json_types[type(value)]].append(sent_at)
    expected = [
        (
            name,
            json_type,
            len(timestamps),
            min(timestamps),
            max(timestamps),
            name in EVENT_FIELDS,
        )
        for (name, json_type), timestamps in sent_times.items()
    ]
    assert_same_rows(profile_payload_fields(spark, dataset), expected)


def test_each_payload_is_stored_once_regardless_of_timestamp(spark, tmp_path):
    records = [
        {"user_id": "u", "cart_total": 1},
        {"user_id": "u", "cart_total": 1, "event_timestamp": -5},
        {"user_id": "u", "cart_total": 1, "event_timestamp": 2**63 - 1},
        {"user_id": None, "cart_total": 1, "event_timestamp": -(2**63)},
        {"user_id": "u", "cart_total": "error"},
    ]
    required = json.loads("{%s}" % REQUIRED_FIELDS_JSON)
    rows = [
        {"payload_id": i, "payload": json.dumps(required | r)}
        for i, r in enumerate(records)
    ]
    lake = Lake(spark, str(tmp_path))
    intake.store_payloads(lake, inspect_payloads(make_df(spark, schema.PAYLOADS, rows)))
    clean_rows = collect_sorted_rows(lake.clean.read(), "log_offset", "event_date")
    assert clean_rows == [(0, "1970-01-01"), (1, "1969-12-31"), (2, None)]
    assert collect_sorted_rows(lake.dead_letters.read(), "log_offset") == [(3,)]
    assert collect_sorted_rows(lake.rejected_payloads.read(), "payload_id") == [(4,)]


def decode_reference_frames(frames, registry: dict[int, str]) -> list[tuple]:
    decoded = [(offset, *avro.read_frame(data, registry)) for offset, data in frames]
    return [
        (offset, outcome, *map(values.get, EVENT_FIELDS))
        for offset, outcome, values in decoded
    ]


def decode(spark, frames: list[bytes | None], registry: dict[int, str]) -> list[tuple]:
    frame_rows = [
        {"frame_offset": offset, "frame_bytes": data}
        for offset, data in enumerate(frames)
    ]
    schema_rows = [
        {"schema_id": schema_id, "schema_json": text}
        for schema_id, text in registry.items()
    ]
    decoded_df = decode_frames(
        make_df(spark, schema.FRAMES, frame_rows),
        make_df(spark, schema.WRITER_SCHEMAS, schema_rows),
    )
    return collect_sorted_rows(decoded_df, "frame_offset", "outcome", *EVENT_FIELDS)


def test_valid_and_corrupt_frames_match_reference_across_writer_schemas(spark):
    writer_schemas = {
        1: {
            name: avro_type
            for name, avro_type in avro.EVENT_TYPES.items()
            if name != "os_browser"
        },
        2**32 - 1: {"note": "string", **dict(reversed(avro.EVENT_TYPES.items()))},
        3: avro.EVENT_TYPES
        | {"user_id": ["string", "null"], "price": "float", "n": ["long"]},
    }
    record = event("é\U0001f6d2", 1, page_url="x" * 300, price=-1.5, quantity=-(2**31))
    record |= {"note": "", "n": -(2**63), "os_browser": "b"}
    variants = [{}, {"user_id": None}, {"note": b"\xff"}, {"category": b"\xed\xa0\x80"}]
    variants += [{"quantity": 2**31}, {"event_timestamp": 2**63 - 1}]
    frames = [
        avro.encode_frame(schema_id, types, record | v)
        for schema_id, types in writer_schemas.items()
        for v in variants
    ]
    rng = random.Random(5)
    for frame in rng.choices(frames, k=3000):
        position = rng.randrange(len(frame))
        frames.append(
            frame[:position] + rng.randbytes(rng.randrange(3)) + frame[position + 1 :]
        )
    header = b"\0\0\0\0\1"
    frames += [
        None,
        b"",
        header[:4],
        header,
        b"{}  ",
        header + b"\xff" * 40,
        b"\0\0\0\0\x09",
    ]
    frames += [
        header + b"\2" + avro.encode_long(size) for size in (-1, 2**62, -(2**63))
    ]
    registry = {
        schema_id: avro.schema_json(types)
        for schema_id, types in writer_schemas.items()
    }
    result = decode(spark, frames, registry)
    assert_same_rows(
        result, decode_reference_frames(enumerate(frames), registry), tolerance=0
    )
    assert len({row[1] for row in result}) == 5


def test_rejects_nested_writer_schema(spark):
    nested_schema = avro.schema_json({"tags": {"type": "array", "items": "string"}})
    with pytest.raises(ValueError, match="tags"):
        decode(spark, [], {1: nested_schema})


def test_frame_ingest(spark, dataset):
    frames = ask(dataset, "SELECT frame_offset, frame_bytes FROM wire_frames")
    registry = dict(ask(dataset, "SELECT schema_id, schema_json FROM wire_schemas"))
    assert_same_rows(
        ingest_wire_frames(spark, dataset), decode_reference_frames(frames, registry)
    )


def test_schema_version_monitor(spark, dataset):
    registry = dict(ask(dataset, "SELECT schema_id, schema_json FROM wire_schemas"))
    versions = dict(ask(dataset, "SELECT schema_id, schema_version FROM wire_schemas"))
    outcome_counts = defaultdict(Counter)
    for day, data in ask(
        dataset, "SELECT arrived_at::DATE, frame_bytes FROM wire_frames"
    ):
        outcome, _ = avro.read_frame(data, registry)
        outcome_counts[
            day, None if outcome == "bad_header" else int.from_bytes(data[1:5])
        ][outcome] += 1
    expected = [
        (
            day,
            schema_id,
            versions.get(schema_id),
            counts.total(),
            *[counts[name] for name in OUTCOMES],
        )
        for (day, schema_id), counts in outcome_counts.items()
    ]
    assert_same_rows(monitor_schema_versions(spark, dataset), expected)


def test_kafka_offsets_do_not_collide_across_partitions(spark):
    records_df = spark.sql(
        "SELECT *, 7L AS offset, timestamp'2024-01-01 00:00:00Z' AS timestamp, x'00' AS value"
        " FROM VALUES 0, 1 AS (partition)"
    )
    assert sorted(collect_sorted_rows(kafka_records_to_frames(records_df))) == [
        (7, START, b"\0"),
        (2**48 + 7, START, b"\0"),
    ]


def test_replay_after_late_schema_registration_matches_direct_decoding(spark, dataset):
    replayed_df = replay_quarantined_frames(spark, dataset)
    frames_df, schemas_df = (
        read_table(spark, dataset, name) for name in ("wire_frames", "wire_schemas")
    )
    columns = replayed_df.drop("first_outcome").columns
    decoded_df = decode_frames(frames_df, schemas_df)
    assert_same_rows(replayed_df.select(columns), decoded_df.select(columns))
    latest_schema_df = schemas_df.orderBy(schemas_df.schema_version.desc()).limit(1)
    quarantined_df = decoded_df.filter("arrived_at < TIMESTAMP_NTZ '2025-03-24'").join(
        latest_schema_df, "schema_id"
    )
    changed_df = replayed_df.filter("outcome != first_outcome")
    assert collect_sorted_rows(changed_df, "frame_offset") == collect_sorted_rows(
        quarantined_df, "frame_offset"
    )


def test_frame_replay_is_idempotent_after_partial_failure(
    spark, data_root, tmp_path, monkeypatch
):
    dataset = f"{data_root}/sf0.001"
    lake = Lake(spark, str(tmp_path))
    frames_df, schemas_df = (
        read_table(spark, dataset, name) for name in ("wire_frames", "wire_schemas")
    )
    intake.store_frames(lake, decode_frames(frames_df, schemas_df.limit(0)))

    def fail_publish(*args):
        raise ConnectionError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.rejected_frames, "publish", fail_publish)
        replay_frames(lake, schemas_df)
    for _ in range(2):
        replay_frames(lake, schemas_df)
    row_counts = [table.read().count() for table in lake.tables()]
    assert row_counts[0] > 0 and sum(row_counts) == frames_df.count()


def test_streaming_revenue_matches_batch_aggregation_of_decoded_frames(
    spark, data_root, tmp_path
):
    dataset = f"{data_root}/sf0.01"
    lake = Lake(spark, f"{tmp_path}/lake")
    frames_df = stream_table(spark, dataset, "wire_frames")
    run = StreamRun(f"{tmp_path}/state")
    for _ in range(2):
        await_all(
            *start_frame_ingest(frames_df, f"{dataset}/wire_schemas.parquet", lake, run)
        )
    stored_df = lake.clean.read().unionByName(
        lake.dead_letters.read(), allowMissingColumns=True
    )
    watermark = max(stored_df.select(event_time()).collect())[0] - WATERMARK_DELAY
    closed_windows = [
        row
        for row in aggregate_window_revenue(stored_df).collect()
        if row.window_end <= watermark
    ]
    assert closed_windows
    assert_same_rows(lake.revenue.read(), closed_windows)
