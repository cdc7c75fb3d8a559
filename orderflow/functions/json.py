"""Strict JSON decoding and encoding for message values.

Spark's parser reads numbers through doubles, and ``"2"`` and ``2`` are indistinguishable when decoded as strings.
Messages are therefore tagged before parsing: the string ``"abc"`` becomes ``"|abc"``, keys included, and the number
``1.50`` becomes ``"1.50|"``. Every field is then read as a string, preserving its JSON type and full precision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    left,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
)

from orderflow.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_NUMERIC_STRING_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\z"
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# Unquoted numeric keys are not tagged, so that the message stays malformed.
_STRING_OR_NUMBER_PATTERN = rf'"({_STRING_BODY_PATTERN})"|(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'
_TAGGED_STRING_OR_NUMBER_PATTERN = rf'(")\|({_STRING_BODY_PATTERN}")|"([^"|]++)\|"'


def is_json(value: Column) -> Column:
    """Return whether the bytes are exactly one well-formed UTF-8 JSON value, of any type."""
    return exists(array(_parse_with_envelope(value, STRING)), _is_valid_envelope)


def with_raw_fields(df: DataFrame, value: Column, schema: StructType) -> DataFrame:
    """Add a ``sent`` struct containing the tagged fields of ``schema``, for use with ``try_cast_field``.

    The struct is null unless ``value`` is a JSON object.
    """
    tagged_schema, untagged_schema = (
        build_schema(**{prefix + name: STRING for name in schema.names})
        for prefix in ("|", "")
    )
    envelope = col("envelope")
    raw_fields = when(
        _is_valid_envelope(envelope), get(envelope["body"], 0).cast(untagged_schema)
    )
    return df.withColumn("envelope", _parse_with_envelope(value, tagged_schema)).select(
        *df.columns, raw_fields.alias("sent")
    )


def try_cast_field(raw_field: Column, target_type: DataType) -> Column:
    """Cast a tagged field to ``target_type``, returning null if it cannot be converted.

    Integer types require an integer literal. Decimal types accept a number or a numeric string and round
    half up. The string type accepts any value and preserves numbers exactly as written.
    """
    is_string = raw_field.startswith("|")
    number = when(
        ~is_string & raw_field.endswith("|"), substring_index(raw_field, "|", 1)
    )
    scalar = when(is_string, substr(raw_field, lit(2))).otherwise(number)
    if target_type == STRING:
        return coalesce(
            scalar,
            regexp_replace(raw_field, _TAGGED_STRING_OR_NUMBER_PATTERN, "$1$2$3"),
        )
    if isinstance(target_type, IntegralType):
        return when(number.rlike(r"\A-?\d+\z"), number.try_cast(target_type))
    if isinstance(target_type, DecimalType):
        return when(scalar.rlike(_NUMERIC_STRING_PATTERN), scalar.try_cast(target_type))
    raise TypeError(
        f"event fields must be text, integers or decimals, not {target_type.simpleString()}"
    )


def explode_key_types(df: DataFrame, value: Column) -> DataFrame:
    """Return one row per top-level ``key`` of each JSON object, with the ``json_type`` of its last value."""
    envelope = col("envelope")
    keys = col("keys")
    first_char = left("text", lit(1))
    json_type = (
        when(first_char == "|", "string")
        .when(first_char.isNull(), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("number")
    )
    all_keys = map_keys("entries")
    has_later_duplicate = array_contains(
        F.slice(keys, col("place") + 2, size(keys)), col("key")
    )
    return (
        df.withColumn("envelope", _parse_with_envelope(value, MapType(STRING, STRING)))
        .withColumn(
            "entries", when(_is_valid_envelope(envelope), get(envelope["body"], 0))
        )
        .withColumn(
            "keys", when(size(array_distinct(all_keys)) < size(all_keys), all_keys)
        )
        .select("*", posexplode_outer("entries").alias("place", "key", "text"))
        .filter(col("key").isNotNull() & (keys.isNull() | ~has_later_duplicate))
        .select(
            *df.columns,
            substr("key", lit(2)).alias("key"),
            json_type.alias("json_type"),
        )
    )


def encode_object(*columns: str) -> Column:
    """Serialise the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _parse_with_envelope(value: Column, payload_type: DataType) -> Column:
    """Tag a JSON value and parse it inside an envelope object.

    ``from_json`` ignores trailing content after the first value; the envelope detects it in the same pass.
    Only the envelope's keys are untagged, so a message cannot close the envelope itself.
    """
    tagged_json = regexp_replace(
        try_validate_utf8(value.cast(STRING)), _STRING_OR_NUMBER_PATTERN, '"$2|$1"'
    )
    envelope_json = concat(lit('{"body":['), tagged_json, lit(',null],"closed":true}'))
    return from_json(
        envelope_json,
        build_schema(
            body=ArrayType(payload_type), closed=BooleanType(), damaged=STRING
        ),
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return (
        envelope["damaged"].isNull()
        & envelope["closed"]
        & (size(envelope["body"]) == 2)
    ).eqNullSafe(True)
