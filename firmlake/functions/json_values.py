"""Inspection and casting of JSON values stored as VARIANT.

These functions never fail on an unexpected structure, and key matching is always case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lower,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# VARIANT stores both integers of up to 38 digits and fractions such as 1.0 as scale-0 decimals.
_LONG_FRACTION_PATTERN = r"-?[0-9]{19,}+\.[0-9]++(?![eE])"
_HUGE_INTEGER_PATTERN = r"-?[1-9][0-9]{38,}+(?![.eE]|\s*+:)"


def parse_document(text: Column, huge_integer: str = '"$2"') -> Column:
    """Parse JSON into a VARIANT, keeping integers and fractions distinct; null if invalid.

    Long fractions are marked as floating-point. Integers too large for VARIANT are replaced with
    ``huge_integer``, which defaults to a string of their digits.
    """

    def replace_numbers(text: Column, pattern: str, replacement: str) -> Column:
        other_tokens = (
            rf'(?:{JSON_STRING_PATTERN}|(?!{pattern})(?:-?[0-9][-+.0-9eE]*+|[^"]))*+'
        )
        return regexp_replace(
            text, rf"\G({other_tokens})({pattern})", f"$1 {replacement}"
        )

    rewritten = replace_numbers(
        replace_numbers(text, _LONG_FRACTION_PATTERN, "$2e0"),
        _HUGE_INTEGER_PATTERN,
        huge_integer,
    )
    return try_parse_json(when(text.rlike("[0-9]{19}"), rewritten).otherwise(text))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object, without inspecting its contents."""
    return value.try_cast("struct<>").isNotNull()


def array_length(value: Column) -> Column:
    """Return the length of a JSON array, or null for any other value."""
    return array_size(value.try_cast("array<struct<>>"))


def get_json_value(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``a.b[0].c``, or null if the path does not exist."""
    return try_variant_get(value, f"$.{path}", "variant")


def as_text(value: Column) -> Column:
    """Cast a JSON string or integer to string; return null for any other type.

    After ``parse_document``, a scale-0 decimal of 19 or more digits was an integer in the source.
    """
    type_pattern = r"\A(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"
    return when(schema_of_variant(value).rlike(type_pattern), value.try_cast("string"))


def get_json_type(value: Column) -> Column:
    """Return the type: object, array, string, boolean, long (integer) or double; null for null."""
    variant_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(array_length(value).isNotNull(), "array")
        .when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(as_text(value).isNotNull(), "long")
        .when(variant_type != "VOID", "double")
    )


def as_integer(value: Column) -> Column:
    """Cast an integer or a string of ASCII digits to bigint; null on overflow or other input."""
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return when(is_integer, text.try_cast("bigint"))


def cast_to_schema(value: Column, schema: StructType) -> Column:
    """Cast a document to ``schema``. A type mismatch nulls only the affected field.

    String fields accept any non-null value, serialized as JSON if needed. Numbers are cast via
    string so that ``true`` or ``1.7`` become null rather than 1.
    """
    return value.try_cast(_with_string_leaves(schema)).try_cast(schema)


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()
