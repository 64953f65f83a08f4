"""Flatten nested documents into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    expr,
    posexplode,
    posexplode_outer,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from firmlake.feeds import TableSpec
from firmlake.functions.paths import (
    field_sql,
    is_scalar,
    quoted,
    scalar_sql,
    get_type_at_path,
    zip_paths,
)


def flatten(
    documents: DataFrame,
    table: TableSpec,
    keep: Sequence[str] = (),
    position: str | None = None,
    outer: bool = False,
) -> DataFrame:
    """Flatten documents into the ``keep`` columns followed by the columns defined in ``table``.

    A table with an array root has one row per element, including null elements. Null or empty
    arrays produce no rows unless ``outer`` is set. ``position`` names a column for the 1-based
    element index, which is 0 on rows added by ``outer``. A missing or non-scalar path yields
    nulls, and an array missing from the schema is treated as empty.
    """
    schema = documents.schema["raw_data"].dataType
    column_exprs = {
        name: scalar_sql(schema, path) for name, path in table.columns.items()
    }
    if table.array_root is not None:
        elements, field_paths = _resolve_array_elements(schema, table)
        explode = posexplode_outer if outer else posexplode
        documents = documents.select(
            "*", explode(elements).alias("element_index", "element")
        )
        column_exprs |= {
            name: quoted("element", *parts) for name, parts in field_paths.items()
        }
        if position:
            column_exprs = {position: "coalesce(element_index + 1, 0)", **column_exprs}
    return documents.selectExpr(*map(quoted, keep), *column_exprs.values()).toDF(
        *keep, *column_exprs
    )


def row_count(documents: DataFrame, table: TableSpec) -> Column:
    """Return the number of rows each document produces for a table with an array root."""
    elements, _ = _resolve_array_elements(documents.schema["raw_data"].dataType, table)
    return zeroifnull(array_size(elements)).cast("long")


def _resolve_array_elements(
    schema: DataType, table: TableSpec
) -> tuple[Column, dict[str, list[str]]]:
    """Return the array to explode and each column's field path within an element.

    Exploding whole elements is faster but reads every leaf field, so the array is pruned to the
    required fields when the table needs fewer than half of them.
    """
    array_type = get_type_at_path(schema, table.array_root)
    if "." in table.array_root or not isinstance(array_type, ArrayType):
        return array(), {}
    scalar_paths = {
        name: path
        for name, path in table.element_paths.items()
        if is_scalar(get_type_at_path(array_type.elementType, path.partition(".")[2]))
    }
    if 0 < 2 * len(scalar_paths) < _leaf_count(array_type.elementType):
        return zip_paths(scalar_paths), {name: [name] for name in scalar_paths}
    field_paths = {name: path.split(".")[1:] for name, path in scalar_paths.items()}
    return expr(field_sql(table.array_root)), field_paths


def _leaf_count(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(_leaf_count(field.dataType) for field in data_type)
    return 1
