"""Schema definitions. Readers always pass an explicit schema to avoid schema inference.

Timestamps are ``timestamp_ntz`` in UTC, which keeps results independent of the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Shop event fields, in the order producers write them.
EVENT_FIELDS = {
    "session_id": TEXT,
    "client_id": TEXT,
    "user_id": TEXT,
    "ip_address": TEXT,
    "device_category": TEXT,
    "os_browser": TEXT,
    "utm_source": TEXT,
    "cart_total": FLOAT,
    "event_id": TEXT,
    "event_timestamp": LONG,
    "event_name": TEXT,
    "page_url": TEXT,
    "product_id": TEXT,
    "category": TEXT,
    "price": FLOAT,
    "quantity": INT,
    "transaction_id": TEXT,
}
REQUIRED_FIELDS = ("event_id", "event_timestamp", "event_name")


def event_fields(*names: str) -> dict[str, DataType]:
    """Return the named event fields with their types, for use in derived schemas."""
    return {name: EVENT_FIELDS[name] for name in names}


# Topic records. A delivery is one decoded message; an event may be delivered many times.
DELIVERIES = record(log_offset=LONG, arrived_at=TIME, **EVENT_FIELDS)
PAYLOADS = record(payload_id=LONG, sent_at=TIME, payload=TEXT)
FRAMES = record(frame_offset=LONG, arrived_at=TIME, frame_bytes=BYTES)
WRITER_SCHEMAS = record(schema_id=LONG, schema_version=INT, schema_json=TEXT)

ERASURE_REQUESTS = record(request_id=LONG, user_id=TEXT, requested_at=TIME)

# Lake tables. ``log_offset`` links a row to its source message, retention is measured from
# ``arrived_at``, and ``replayed`` flags a repaired dead letter.
_DELIVERY_METADATA_FIELDS = {"log_offset": LONG, "arrived_at": TIME}
CLEAN_LAKE = record(
    **EVENT_FIELDS,
    ts=TIME,
    **_DELIVERY_METADATA_FIELDS,
    replayed=BooleanType(),
    event_date=TEXT,
)
DEAD_LETTER_LAKE = record(**EVENT_FIELDS, **_DELIVERY_METADATA_FIELDS, event_date=TEXT)
REVENUE_LAKE = record(
    window_start=TIME,
    window_end=TIME,
    user_id=TEXT,
    total_revenue=DOUBLE,
    event_date=TEXT,
)
REVENUE_ARCHIVE = record(
    window_start=TIME,
    window_end=TIME,
    user_id=TEXT,
    total_revenue=FLOAT,
    event_date=TEXT,
)
LATE_PURCHASES = record(
    log_offset=LONG,
    event_id=TEXT,
    user_id=TEXT,
    event_time=TIME,
    window_end=TIME,
    watermark_time=TIME,
    cart_total=FLOAT,
)
REJECTED_PAYLOADS = record(payload_id=LONG, payload=TEXT, reason=TEXT, field_name=TEXT)
REJECTED_FRAMES = record(
    frame_offset=LONG, arrived_at=TIME, frame_bytes=BYTES, outcome=TEXT
)

# Warehouse tables.
LATEST_EVENTS = record(**EVENT_FIELDS, event_date=TEXT)
_VALIDITY_FIELDS = {"updated_at": TIME, "valid_from": TIME, "valid_to": TIME}
PRODUCT_HISTORY = record(
    scd_id=TEXT, **event_fields("product_id", "category", "price"), **_VALIDITY_FIELDS
)
USER_HISTORY = record(
    scd_id=TEXT,
    **event_fields("client_id", "user_id", "ip_address"),
    **event_fields("device_category", "os_browser", "utm_source"),
    **_VALIDITY_FIELDS,
)
EVENT_FACTS = record(
    **event_fields("session_id", "user_id", "client_id", "event_id"),
    event_time=TIME,
    event_name=TEXT,
)
PURCHASE_FACTS = record(
    **event_fields("session_id", "event_id", "user_id", "transaction_id"),
    **event_fields("product_id", "quantity", "cart_total"),
    event_time=TIME,
    event_name=TEXT,
)
FUNNEL_COUNTS = {
    "total_sessions": LONG,
    "sessions_with_views": LONG,
    "sessions_with_cart": LONG,
    "sessions_with_purchase": LONG,
}
FUNNEL = record(utm_source=TEXT, **FUNNEL_COUNTS)
CHECK_RESULTS = record(
    run_time=TIME,
    table_name=TEXT,
    column_name=TEXT,
    check_name=TEXT,
    layer=TEXT,
    severity=TEXT,
    failures=LONG,
    status=TEXT,
)
