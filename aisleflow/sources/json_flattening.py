"""Fallback parser for the rare JSON objects that Spark rejects or parses with double rounding.

Spark's parser rejects duplicate keys in nested values, very long numbers and very deep nesting, all
of which are valid JSON. These payloads are rewritten as flat objects with the same top-level types.
"""

import json
import math
from collections.abc import Collection
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from aisleflow.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

MAX_INTEGER_LENGTH = 20


def _encode_float(literal: str) -> bytes:
    """Encode a numeric literal as a double that rounds to the same 32-bit float as the literal.

    Inexact values use round-to-odd, so the double cannot lie halfway between two floats.
    """
    value = float(literal)
    if math.isinf(value):
        return b"-1e999" if value < 0 else b"1e999"
    if value and value / math.ulp(value) % 2 == 0 and Decimal(literal) != value:
        value = math.nextafter(
            value, math.inf if Decimal(literal) > value else -math.inf
        )
    return f"{value:.17e}".encode()


def _encode_integer(literal: str) -> bytes:
    return (
        literal.encode()
        if len(literal) <= MAX_INTEGER_LENGTH
        else _encode_float(literal)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _flatten_payload(
    payload: str | None, field_names: Collection[str] | None
) -> str | None:
    try:
        fields = json.loads(
            payload,
            parse_float=_encode_float,
            parse_int=_encode_integer,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict):
        return None

    def serialize(value: object) -> str:
        if isinstance(value, bytes):
            return value.decode()
        return json.dumps(type(value)() if isinstance(value, dict | list) else value)

    selected = [name for name in fields if field_names is None or name in field_names]
    return "{%s}" % ",".join(
        f"{json.dumps(name)}:{serialize(fields[name])}" for name in selected
    )


def flatten_json(payload: Column, field_names: Collection[str] | None = None) -> Column:
    """Rewrite a JSON object with its nested objects and arrays emptied.

    Keep only ``field_names`` if given. Return null if the payload is not a JSON object.
    """

    @arrow_udf("string")
    def flatten(payloads: pa.Array) -> pa.Array:
        flattened = [
            _flatten_payload(text, field_names) if text else None
            for text in payloads.to_pylist()
        ]
        return pa.array(flattened, pa.string())

    return flatten(payload)
