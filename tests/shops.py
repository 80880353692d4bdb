"""A small synthetic shop dataset with frequent ties, nulls, duplicates and boundary values."""

import json
import random
from datetime import datetime, timedelta
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aisleflow.functions.clock import EPOCH, duration_millis
from aisleflow.functions.events import ACTIONS
from aisleflow.schema import EVENT_FIELDS
from aisleflow.sources.dataset import TABLES
from tests import avro

# Session start times, including just before midnights that jobs treat specially and within
# New York's daylight saving time gap.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 2, 23, 45),
    datetime(2025, 3, 9, 2, 15),
    datetime(2025, 3, 9, 23, 45),
    datetime(2025, 3, 16, 23, 45),
    datetime(2025, 3, 23, 23, 45),
    datetime(2025, 3, 30, 23, 45),
    datetime(2025, 4, 2, 12, 0),
]
EVENT_GAPS_MS = [
    0,
    0,
    1,
    999,
    20_000,
    59_999,
    60_000,
    60_000,
    900_000,
    1_800_000,
    1_800_001,
]
AMOUNTS = [0.0, 0.125, -0.375, 1.005, 19.99, 19.99, 250.0, -40.0, nan, inf, None]
SOURCES = ["ads", "ads", "mail", "Ads", "", "null", "café", "café", "\U0001f6d2", None]
PRODUCTS = ["p1", "p1", "p2", "p2", "p3", "p4", "p5", "Ｐ", "\U0001f381", " ", "", None]
URLS = [
    "/a?utm_campaign=x&utm_campaign=y",
    "/a?old_utm_campaign=z&utm_campaign=b=c?d",
    "/a#top?utm_campaign=x",
    "/b?x=\n&utm_campaign=two\nlines#end",
    "?utm_campaign=",
    "/c&utm_campaign=x",
    "",
    None,
]


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _session(rng: random.Random, session_index: int) -> list[dict]:
    user_id = rng.choice(["guest", "guest", "", *[f"u{rng.randrange(25)}"] * 4])
    session_fields = {
        "session_id": rng.choice([f"s{session_index}"] * 6 + ["hot", "hot", ""]),
        "client_id": rng.choice(["kiosk", "", None, *[f"c{rng.randrange(90)}"] * 9]),
        "user_id": user_id,
        "ip_address": rng.choice(["192.0.2.1", "192.0.2.2", None]),
        "device_category": rng.choice(["phone", "", None]),
        "os_browser": rng.choice(["a", "b"]),
        "utm_source": rng.choice(SOURCES),
    }
    event_time = rng.choice(BASE_TIMESTAMPS)
    events = []
    for step in range(rng.choice([1, 2, 4, 6, 9, 14])):
        event_time += timedelta(milliseconds=rng.choice(EVENT_GAPS_MS))
        event_names = [
            *ACTIONS,
            "view_item",
            "view_item",
            "Purchase",
            "drop",
            "",
            "a>b",
        ]
        row = session_fields | {
            "cart_total": rng.choice(AMOUNTS),
            "event_id": f"{rng.getrandbits(32):08x}",
            "event_timestamp": (
                duration_millis(event_time - EPOCH) if rng.random() > 0.01 else 5
            ),
            "event_name": (
                ACTIONS[step % 5] if rng.random() < 0.5 else rng.choice(event_names)
            ),
            "page_url": rng.choice(URLS),
            "product_id": rng.choice(PRODUCTS),
            "category": rng.choice(["toys", "toys", "tools", "", None]),
            "price": rng.choice(AMOUNTS),
            "quantity": rng.choice([1, 1, 3, 0, -1, None]),
            "transaction_id": rng.choice(["t1", "t2", " ", "", None, None]),
            "arrived_at": event_time
            + timedelta(seconds=rng.choice([-2, 0, 0.0005, 30, 3600, 400_000])),
        }
        if rng.random() < 0.1:
            row[rng.choice(["user_id", "session_id", "utm_source"])] = rng.choice(
                [None, "other"]
            )
        events.append(row)
    return events


def _make_duplicate(rng: random.Random, row: dict) -> dict:
    overrides = rng.choice(
        [
            {},
            {"event_timestamp": row["event_timestamp"] + 900_000},
            {"event_timestamp": row["event_timestamp"] + 1, "session_id": None},
            {"event_name": rng.choice(ACTIONS)},
            {"page_url": rng.choice(URLS), "product_id": rng.choice(PRODUCTS)},
            {"cart_total": rng.choice(AMOUNTS)},
        ]
    )
    return (
        row
        | overrides
        | {"arrived_at": row["arrived_at"] + timedelta(minutes=rng.choice([0, 45]))}
    )


def _make_scd2_history(
    rng: random.Random, rows: list[dict], key_column: str
) -> list[dict]:
    versions = {}
    for i, row in enumerate(row for row in rows if row[key_column] is not None):
        start = rng.choice(BASE_TIMESTAMPS[:3]) + timedelta(
            minutes=15 * rng.randrange(-8, 8)
        )
        duration_minutes = rng.choice([None, None, -15, 0, 15, 30, 60, 10_080])
        end = (
            None
            if duration_minutes is None
            else start + timedelta(minutes=duration_minutes)
        )
        validity = {"updated_at": start, "valid_from": start, "valid_to": end}
        versions[row[key_column], start] = row | validity | {"scd_id": f"v{i}"}
    return list(versions.values())


def _make_json_payload(rng: random.Random, row: dict) -> str | None:
    values = {name: row[name] for name in EVENT_FIELDS}
    values = {
        k: v for k, v in values.items() if not isinstance(v, float) or isfinite(v)
    }
    if rng.random() < 0.4:
        fuzz_values = [None, "7", 7, 7.0, 2**31, 2**63, True, [], {"a": 1}]
        values[rng.choice(list(EVENT_FIELDS))] = rng.choice(fuzz_values)
    text = json.dumps(
        values, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [text] * 20 + [text[:-1], text + text, f"[{text}]", "null", "", None]
    )


def _make_avro_frame(rng: random.Random, row: dict) -> bytes | None:
    frame = avro.encode_frame(1, avro.EVENT_TYPES, row)
    offset = rng.randrange(len(frame))
    corrupted = frame[:offset] + rng.randbytes(1) + frame[offset + 1 :]
    # A corrupted timestamp may be out of range; a separate test covers that case.
    decoded = avro.read_frame(corrupted, {1: avro.schema_json(avro.EVENT_TYPES)})[1]
    if decoded.get("event_timestamp", row["event_timestamp"]) != row["event_timestamp"]:
        return None
    return rng.choice(
        [frame, frame, corrupted, corrupted, frame[:offset], frame + b"\0"]
    )


def generate_edge_case_dataset(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of the shop dataset, keyed by table name."""
    rng = random.Random(seed)
    events = [row for i in range(260) for row in _session(rng, i)]
    rows = (
        events
        + [_make_duplicate(rng, row) for row in rng.choices(events, k=300)]
        + [events[0]] * 40
    )
    rows.sort(key=lambda row: row["arrived_at"])
    rows = [row | {"log_offset": i * 1_000_003} for i, row in enumerate(rows)]
    rng.shuffle(rows)
    facts = [
        row | {"event_time": EPOCH + timedelta(milliseconds=row["event_timestamp"])}
        for row in rng.sample(events, 1000)
        if None not in (row["session_id"], row["user_id"], row["cart_total"])
        and row["event_timestamp"]
        <= duration_millis(BASE_TIMESTAMPS[2] - EPOCH) + 900_000
    ]
    window_starts = [
        datetime(2025, 1, 20) + timedelta(days=rng.randrange(-30, 12))
        for _ in range(90)
    ]
    return {
        "shop_events": rows,
        "producer_payloads": [
            {
                "payload_id": i,
                "sent_at": row["arrived_at"],
                "payload": _make_json_payload(rng, row),
            }
            for i, row in enumerate(events[:600])
        ],
        "wire_frames": [
            {
                "frame_offset": i,
                "arrived_at": row["arrived_at"],
                "frame_bytes": _make_avro_frame(rng, row),
            }
            for i, row in enumerate(events)
        ],
        "wire_schemas": [
            {
                "schema_id": 1,
                "schema_version": 1,
                "schema_json": avro.schema_json(avro.EVENT_TYPES),
            }
        ],
        "loaded_events": facts,
        "loaded_purchases": [row for row in facts if row["event_name"] == "purchase"],
        "user_versions": _make_scd2_history(rng, rng.sample(events, 200), "user_id"),
        "product_versions": _make_scd2_history(
            rng, rng.sample(events, 25), "product_id"
        ),
        "revenue_archive": [
            {
                "window_start": start,
                "window_end": start + timedelta(minutes=1),
                "user_id": rng.choice(["u1", "u2", "", None]),
                "total_revenue": rng.choice(AMOUNTS[:-1]),
                "event_date": rng.choice(
                    [str(start.date())] * 5 + ["2025-02-30", "2025-1-5", ""]
                ),
            }
            for start in window_starts
        ],
        "erasure_requests": [
            {
                "request_id": i,
                "user_id": user_id,
                "requested_at": datetime(2025, 4, 1 + i),
            }
            for i, user_id in enumerate(
                ["u1", "u1", "u3", "u4 ", "", None, "guest", "u2"]
            )
        ],
    }
