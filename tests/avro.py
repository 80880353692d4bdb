"""A plain, record-by-record Avro writer and reader to test the vectorised decoder against."""

import io
import json
import struct

from aisleflow.schema import EVENT_FIELDS, REQUIRED_FIELDS

_KINDS = {"string": "string", "float": "float", "int": "int", "bigint": "long"}

EVENT_TYPES = {
    name: (
        _KINDS[kind.simpleString()]
        if name in REQUIRED_FIELDS
        else ["null", _KINDS[kind.simpleString()]]
    )
    for name, kind in EVENT_FIELDS.items()
}


def schema_json(types: dict) -> str:
    fields = [{"name": name, "type": kind} for name, kind in types.items()]
    return json.dumps({"type": "record", "name": "Event", "fields": fields})


def long_bytes(number: int) -> bytes:
    bits = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while bits >= 0x80:
        encoded.append(bits & 0x7F | 0x80)
        bits >>= 7
    return bytes([*encoded, bits])


def _value_bytes(kind, value) -> bytes:
    if isinstance(kind, list):
        branch = next(
            i for i, name in enumerate(kind) if (name == "null") == (value is None)
        )
        return long_bytes(branch) + (
            b"" if value is None else _value_bytes(kind[branch], value)
        )
    if kind == "string":
        text = value if isinstance(value, bytes) else value.encode()
        return long_bytes(len(text)) + text
    return struct.pack("<f", value) if kind == "float" else long_bytes(value)


def frame(schema_id: int, types: dict, values: dict) -> bytes:
    body = b"".join(
        _value_bytes(kind, values.get(name)) for name, kind in types.items()
    )
    return struct.pack(">BI", 0, schema_id) + body


def _take(body: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(body.getbuffer()) - body.tell():
        raise ValueError("cut short")
    return body.read(size)


def _read_long(body: io.BytesIO, width: int = 64) -> int:
    bits = 0
    for shift in range(0, 70, 7):
        (byte,) = _take(body, 1)
        bits |= (byte & 0x7F) << shift
        if byte < 0x80 and bits < 2**width:
            return (bits >> 1) ^ -(bits & 1)
        if byte < 0x80:
            break
    raise ValueError("number out of range")


def _read_value(body: io.BytesIO, kind):
    if isinstance(kind, list):
        branch = _read_long(body)
        if not 0 <= branch < len(kind):
            raise ValueError("no such branch")
        return None if kind[branch] == "null" else _read_value(body, kind[branch])
    if kind == "string":
        return _take(body, _read_long(body)).decode()
    if kind == "float":
        return struct.unpack("<f", _take(body, 4))[0]
    return _read_long(body, 32 if kind == "int" else 64)


def read_frame(data: bytes | None, registry: dict[int, str]) -> tuple[str, dict]:
    """A frame's outcome and fields."""
    if data is None or len(data) < 5 or data[0] != 0:
        return "bad_header", {}
    schema = registry.get(int.from_bytes(data[1:5]))
    if schema is None:
        return "unknown_schema", {}
    body = io.BytesIO(data[5:])
    try:
        values = {
            f["name"]: _read_value(body, f["type"])
            for f in json.loads(schema)["fields"]
        }
    except ValueError:
        return "bad_body", {}
    if body.read():
        return "bad_body", {}
    is_valid = (
        values.get("user_id") is not None and values.get("cart_total") is not None
    )
    return "clean" if is_valid else "dead_letter", values
