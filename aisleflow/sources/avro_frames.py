"""Decode Avro messages in the schema registry wire format.

A frame is a zero magic byte, a four-byte schema ID and one Avro record in that writer schema.
Spark's ``from_avro`` needs an optional module, supports a single writer schema, and accepts
trailing bytes and invalid UTF-8. This module instead validates the header in Spark and decodes the
flat records in Arrow batches, one field at a time, vectorized across frames.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, length, lit, substring, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from aisleflow.functions.events import is_valid
from aisleflow.schema import BYTES, EVENT_FIELDS, LONG, TIME, WRITER_SCHEMAS, record
from aisleflow.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

HEADER_BYTES = 5
MAX_WRITER_SCHEMAS = 10_000

DECODED_OUTCOMES = ("clean", "dead_letter")
OUTCOMES = (*DECODED_OUTCOMES, "bad_header", "unknown_schema", "bad_body")

_DECODED_SCHEMA = record(
    frame_offset=LONG,
    arrived_at=TIME,
    frame_bytes=BYTES,
    schema_id=LONG,
    sound=BooleanType(),
    **EVENT_FIELDS,
)


class WriterField(NamedTuple):
    """A writer schema field. ``branches`` lists the member types of a union, or is empty."""

    name: str
    kind: str
    branches: tuple[str, ...]


def _parse_writer_field(field: dict) -> WriterField:
    is_union = isinstance(field["type"], list)
    types = field["type"] if is_union else [field["type"]]
    type_names = tuple(
        spec["type"] if isinstance(spec, dict) else spec for spec in types
    )
    non_null_types = [name for name in type_names if name != "null"]
    if len(non_null_types) != 1 or non_null_types[0] not in (
        "string",
        "float",
        "int",
        "long",
    ):
        raise ValueError(f"Unsupported type of field {field['name']}: {field['type']}")
    return WriterField(field["name"], non_null_types[0], type_names if is_union else ())


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the currently registered writer schemas from a Parquet table."""
    return spark.read.schema(WRITER_SCHEMAS).parquet(path)


def collect_writer_schemas(registry: DataFrame) -> dict[int, list[WriterField]]:
    """Collect each schema's fields. The registry size is capped because every task gets a copy."""
    rows = registry.select("schema_id", "schema_json").take(MAX_WRITER_SCHEMAS + 1)
    if len(rows) > MAX_WRITER_SCHEMAS:
        raise ValueError(
            f"The registry holds more than {MAX_WRITER_SCHEMAS} writer schemas"
        )
    return {
        schema_id: [
            _parse_writer_field(field) for field in json.loads(schema_json)["fields"]
        ]
        for schema_id, schema_json in rows
    }


def _is_utf8(data: bytes) -> bool:
    return data.decode(errors="ignore").encode() == data


class _AvroBatchReader:
    """Vectorized Avro reader with one cursor per frame. ``sound`` is false for corrupt frames."""

    def __init__(self, frames: pa.Array):
        frames = frames.cast(pa.large_binary())
        _, offset_buffer, self.buffer = frames.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[frames.offset :][
            : len(frames) + 1
        ]
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.at = offsets[:-1] + HEADER_BYTES
        self.end = offsets[1:]
        self.sound = np.ones(len(frames), bool)

    def read(self, field: WriterField) -> pa.Array:
        """Read the next field from every frame."""
        present = np.ones(len(self.at), bool)
        if field.branches:
            branch_index = self._longs(present)
            self.sound &= (branch_index >= 0) & (branch_index < len(field.branches))
            present = branch_index == field.branches.index(field.kind)
        if field.kind == "string":
            return self._strings(present)
        if field.kind == "float":
            starts = self._skip(4 * present)
            float_bytes = self.bytes.take(starts[:, None] + np.arange(4), mode="clip")
            return pa.array(float_bytes.view("<f4").ravel(), mask=~present)
        values = self._longs(present)
        if field.kind == "int":
            self.sound &= values == values.astype(np.int32)
            values = values.astype(np.int32)
        return pa.array(values, mask=~present)

    def _skip(self, sizes: np.ndarray) -> np.ndarray:
        """Advance the cursors by ``sizes`` bytes if in bounds, and return their old positions."""
        self.sound &= (sizes >= 0) & (sizes <= self.end - self.at)
        starts, self.at = self.at, self.at + np.where(self.sound, sizes, 0)
        return starts

    def _longs(self, present: np.ndarray) -> np.ndarray:
        """Decode zigzag varints of up to ten bytes, returning 0 for absent values."""
        bits = np.zeros(len(present), np.uint64)
        for shift in range(0, 64, 7):
            starts = self._skip(present.astype(np.int64))
            byte = np.where(
                present & self.sound, self.bytes.take(starts, mode="clip"), 0
            )
            bits |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.sound &= byte <= 1
            present = byte >= 0x80
            if not present.any():
                break
        return (bits >> np.uint64(1)).astype(np.int64) ^ -(bits & np.uint64(1)).astype(
            np.int64
        )

    def _strings(self, present: np.ndarray) -> pa.Array:
        starts = self._skip(self._longs(present))
        # Slice the buffer at each string's start and end offset; the even slices are the strings.
        offsets = np.column_stack([starts, self.at]).ravel()
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self.buffer],
        )
        values = slices.take(np.arange(0, len(offsets), 2))
        try:
            return pc.if_else(present, values, None).cast(pa.string())
        except pa.ArrowInvalid:
            self.sound &= np.array([_is_utf8(value) for value in values.to_pylist()])
            return pc.if_else(present & self.sound, values, None).cast(pa.string())


def _decode_batch(
    frames: pa.RecordBatch, fields: list[WriterField] | None, output_schema: pa.Schema
) -> pa.RecordBatch:
    """Decode frames that share a writer schema. Only undecodable frames keep their raw bytes."""
    columns = dict(zip(frames.schema.names, frames.columns))
    if fields is not None:
        reader = _AvroBatchReader(columns["frame_bytes"])
        values = {field.name: reader.read(field) for field in fields}
        valid = pa.array(reader.sound & (reader.at == reader.end))
        for name in values.keys() & EVENT_FIELDS:
            columns[name] = pc.if_else(valid, values[name], None)
        columns.update(
            sound=valid, frame_bytes=pc.if_else(valid, None, columns["frame_bytes"])
        )
    nulls = pa.nulls(len(frames))
    arrays = [
        columns.get(column.name, nulls).cast(column.type) for column in output_schema
    ]
    return pa.record_batch(arrays, schema=output_schema)


def decode_frames(frames: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``schema_id``, ``outcome`` and the event columns to a batch or stream of frames.

    Rows with outcome ``bad_header``, ``unknown_schema`` or ``bad_body`` keep ``frame_bytes`` and
    have null event fields. For ``clean`` and ``dead_letter`` rows, fields are resolved by name:
    those missing from the writer schema are null, and those not in the event schema are dropped.
    """
    schemas = collect_writer_schemas(registry)
    output_schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["schema_id"].fill_null(-1).to_numpy()
            is_registered = (ids >= 0) & np.isin(ids, list(schemas))
            yield _decode_batch(batch.filter(~is_registered), None, output_schema)
            for schema_id in np.unique(ids[is_registered]):
                yield _decode_batch(
                    batch.filter(ids == schema_id), schemas[schema_id], output_schema
                )

    frame = col("frame_bytes")
    has_header = (length(frame) >= HEADER_BYTES) & (
        substring(frame, 1, 1) == lit(b"\0")
    )
    schema_id = when(has_header, conv(F.hex(substring(frame, 2, 4)), 16, 10).cast(LONG))
    outcome = (
        when(col("schema_id").isNull(), "bad_header")
        .when(col("sound").isNull(), "unknown_schema")
        .when(~col("sound"), "bad_body")
        .when(is_valid(), "clean")
        .otherwise("dead_letter")
    )
    return (
        frames.select("frame_offset", "arrived_at", frame, schema_id.alias("schema_id"))
        .mapInArrow(decode, _DECODED_SCHEMA)
        .withColumn("outcome", outcome)
        .drop("sound")
    )
