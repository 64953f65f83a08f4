"""Dotted paths under a staged row's ``raw_data``, resolved against its schema at planning time.

Names match exactly, regardless of the session's case sensitivity, and paths traverse structs only.
A path missing from the schema resolves to a constant instead of failing the query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def quoted(*names: str) -> str:
    """Return SQL for a column or nested field, quoting each name so that its dots are literal."""
    return ".".join("`{}`".format(name.replace("`", "``")) for name in names)


def field_sql(path: str) -> str:
    """Return SQL for a path known to exist. Inside an array, it selects one value per element."""
    return quoted("raw_data", *path.split("."))


def get_type_at_path(data_type: DataType | None, path: str) -> DataType | None:
    """Return the type at ``path`` within ``data_type``, or None if the path does not exist."""
    for name in path.split("."):
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def add_field_at_path(
    schema: StructType, path: str, array_root: str | None = None
) -> StructType:
    """Return the schema with a string field added at ``path``, unless an existing field conflicts.

    The path may traverse the top-level array named ``array_root``.
    """
    name, dot, subpath = path.partition(".")
    is_array = name == array_root
    if name in schema.names:
        field_type = schema[name].dataType
        if is_array != isinstance(field_type, ArrayType):
            return schema
        field_type = field_type.elementType if is_array else field_type
    elif name.lower() in map(str.lower, ["", *schema.names]):
        return schema
    else:
        field_type = StructType() if dot else StringType()
    if dot and isinstance(field_type, StructType):
        field_type = add_field_at_path(field_type, subpath)
    if field_type == StructType():
        return schema
    types_by_name = {field.name: field.dataType for field in schema}
    types_by_name[name] = ArrayType(field_type) if is_array else field_type
    return StructType([StructField(*field) for field in types_by_name.items()])


def is_scalar(data_type: DataType | None) -> bool:
    """Check whether the type is scalar and can therefore be a column of a flat table."""
    return data_type is not None and not isinstance(
        data_type, (StructType, ArrayType, MapType)
    )


def scalar_sql(schema: DataType, path: str) -> str:
    """Return SQL for the scalar at ``path``, or for a null string if there is no such scalar."""
    return (
        field_sql(path)
        if is_scalar(get_type_at_path(schema, path))
        else "CAST(NULL AS STRING)"
    )


def presence_sql(schema: DataType, path: str) -> str:
    """Return a SQL predicate that ``path`` exists and is not null. It never evaluates to null."""
    return (
        "false"
        if get_type_at_path(schema, path) is None
        else f"{field_sql(path)} IS NOT NULL"
    )


def zip_paths(paths: Mapping[str, str]) -> Column:
    """Project the array shared by all ``paths`` to one flat field per ``name: path`` entry.

    Unlike exploding or transforming whole elements, this allows nested column pruning in the scan.
    A null element becomes a struct whose fields are all null.
    """
    return arrays_zip(
        *[expr(field_sql(path)).alias(name) for name, path in paths.items()]
    )
