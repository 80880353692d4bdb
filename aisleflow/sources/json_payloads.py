"""Strict decoding of JSON payloads into event columns.

``from_json`` with the event schema is too permissive for schema validation: it coerces numbers to
strings, reads ``"NaN"`` as a float and ignores trailing content. Fields are therefore parsed as
variants, which preserve their JSON type, and each is cast only if that type is compatible.
Only the few payloads that Spark cannot parse reliably use a fallback parser outside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    schema_of_variant,
    size,
    struct,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from aisleflow.schema import (
    EVENT_FIELDS,
    FLOAT,
    INT,
    LONG,
    REQUIRED_FIELDS,
    TEXT,
    record,
)
from aisleflow.sources.json_flattening import flatten_json

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Variant types accepted for each column type.
_COMPATIBLE_JSON_TYPES = {
    TEXT: "'STRING'",
    FLOAT: "'BIGINT', 'DECIMAL', 'DOUBLE'",
    INT: "'BIGINT'",
    LONG: "'BIGINT'",
}


def _with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a generator so that downstream filters do not re-evaluate them.

    Spark otherwise inlines a column's full expression, including the parser, at every reference.
    """
    return inline(array(struct(*columns)))


def _with_fields(payloads: DataFrame, fields_type: StructType | MapType) -> DataFrame:
    """Add the top-level variants as ``_fields``, which is null unless the payload is one object.

    The payload is parsed inside an envelope with a ``seal`` sentinel to detect trailing content.
    """
    payload = col("payload")
    checksum = xxhash64("payload")
    body = col("_parsed.body")
    envelope = concat(
        lit('{"body":['), payload, lit(',{"seal":'), checksum.cast(TEXT), lit("}]}")
    )
    parsed = from_json(
        envelope, record(body=ArrayType(fields_type), corrupt=TEXT), _STRICT_JSON
    )
    is_single_object = (
        col("_parsed.corrupt").isNull()
        & (size(body) == 2)
        & (get(body, 1)["seal"].try_cast(LONG) == checksum)
    )
    field_names = fields_type.names if isinstance(fields_type, StructType) else None
    float_fields = [
        name for name in field_names or [] if EVENT_FIELDS.get(name) == FLOAT
    ]
    variant_types = array(
        *[schema_of_variant(get(body, 0)[name]) for name in float_fields], lit("")
    )
    is_reliable = is_single_object & ~array_contains(
        variant_types, "DOUBLE"
    ).eqNullSafe(True)
    fallback_payload = when(col("_settled"), lit(None)).otherwise(payload)
    reparsed = try_parse_json(flatten_json(fallback_payload, field_names)).cast(
        fields_type
    )
    return (
        payloads.select("*", _with_pushdown_barrier(parsed.alias("_parsed")))
        .withColumn("_settled", is_reliable)
        .withColumn("_fields", when(col("_settled"), get(body, 0)).otherwise(reparsed))
        .select(*payloads.columns, _with_pushdown_barrier("_fields"))
    )


def _type_sql(variant: str) -> str:
    return f"substring_index(schema_of_variant({variant}), '(', 1)"


def _value_sql(name: str, data_type: DataType) -> str:
    """Build SQL that casts a field to its column type, or null on a type mismatch or overflow."""
    variant = f"_fields.{name}"
    is_compatible = f"{_type_sql(variant)} IN ({_COMPATIBLE_JSON_TYPES[data_type]})"
    return f"if({is_compatible}, try_cast({variant} AS {data_type.simpleString()}), NULL) AS {name}"


def _schema_violation_sql(name: str) -> str:
    """Build the ``CASE`` branch that returns the reason and field name of a schema violation."""
    is_present = f"_fields.{name} IS NOT NULL AND NOT is_variant_null(_fields.{name})"
    return f"""
        WHEN {name} IS NULL AND ({name in REQUIRED_FIELDS} OR {is_present})
        THEN (if({is_present}, 'wrong_type', 'missing_required') AS reason, '{name}' AS field_name)
    """


def _with_event_columns(payloads: DataFrame) -> DataFrame:
    variant_schema = record(**dict.fromkeys([*EVENT_FIELDS, "seal"], VariantType()))
    value_exprs = [
        _value_sql(name, data_type) for name, data_type in EVENT_FIELDS.items()
    ]
    return _with_fields(payloads, variant_schema).selectExpr("*", *value_exprs)


def decode_objects(payloads: DataFrame) -> DataFrame:
    """Return the rows whose ``payload`` is a single JSON object, with the event columns added.

    Missing or wrongly typed fields are null; the remaining fields are still populated.
    """
    return _with_event_columns(payloads).filter("_fields IS NOT NULL").drop("_fields")


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Validate each ``payload`` and add the event columns, ``reason`` and ``field_name``.

    ``reason`` is null for a record that matches the schema and ``malformed`` for anything but one
    complete JSON object. Otherwise it is ``missing_required`` or ``wrong_type``, and
    ``field_name`` is the first invalid field.
    """
    violation_sql = f"""
        CASE WHEN _fields IS NULL THEN ('malformed' AS reason, string(NULL) AS field_name)
        {"".join(map(_schema_violation_sql, EVENT_FIELDS))} END
    """
    return (
        _with_event_columns(payloads)
        .withColumn("_fault", expr(violation_sql))
        .select(*payloads.columns, _with_pushdown_barrier(*EVENT_FIELDS, "_fault"))
        .select(*payloads.columns, *EVENT_FIELDS, "_fault.*")
    )


def explode_payload_fields(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one row per top-level field, with ``field_name`` and ``json_type``."""
    json_type = f"""
        CASE substring_index({_type_sql("value")}, '<', 1)
            WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS json_type
    """
    return (
        _with_fields(payloads, MapType(TEXT, VariantType()))
        .select(*payloads.columns, explode("_fields").alias("field_name", "value"))
        .selectExpr(*payloads.columns, "field_name", json_type)
    )
