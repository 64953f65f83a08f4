"""Union DataFrames by column name, with support for nested schema drift."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, transform, try_parse_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from firmlake.functions.paths import is_scalar


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_merge_schemas(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames under a merged schema that contains all of their fields.

    Fields are matched by name at any depth, including inside arrays. Missing fields become null.
    """
    merged_schema = reduce(wider_type, [df.schema for df in dfs])
    return union_all(
        df.select(_cast_fields(df, df.schema, merged_schema)) for df in dfs
    )


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type, widening numeric types and using string for other conflicts."""
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, StructType) and isinstance(right, StructType):
        types = {field.name: field.dataType for field in left}
        for field in right:
            types[field.name] = wider_type(
                types.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def cast_by_name(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a column, matching fields by name at any depth. Values that fail to cast become null.

    Structs and arrays are converted to and from strings as JSON.
    """
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return when(value.isNotNull(), struct(*_cast_fields(value, source, target)))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda item: cast_by_name(item, source.elementType, target.elementType),
        )
    if is_scalar(source) and is_scalar(target):
        return value.try_cast(target)
    serialized = value.cast("string") if is_scalar(source) else to_json(value)
    return (serialized if is_scalar(target) else try_parse_json(serialized)).try_cast(
        target
    )


def _cast_fields(
    record: Column | DataFrame, source: StructType, target: StructType
) -> list[Column]:
    return [
        (
            cast_by_name(
                record[field.name], source[field.name].dataType, field.dataType
            ).alias(field.name)
            if field.name in source.names
            else lit(None).cast(field.dataType).alias(field.name)
        )
        for field in target
    ]
