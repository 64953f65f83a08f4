"""DataFrame helpers for selecting operator input columns and sizing workloads."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from firmlake.functions.paths import quoted
from firmlake.scratch import temporary_steps
from firmlake.session import settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def typed_column(name: str, data_type: str) -> Column:
    """Reference a column by its literal name and cast it, as an all-null column may be untyped."""
    return col(quoted(name)).cast(data_type)


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only (id, text) to avoid name collisions with an operator's internal columns."""
    return docs.select(
        typed_column(id_col, "long").alias("id"),
        typed_column(text_col, "string").alias("text"),
    )


def pack_row(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``row`` struct to avoid name collisions."""
    return struct(*map(quoted, df.drop(*excluded_cols).columns)).alias("row")


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap ``temporary_steps``, deleting each step's shuffle files once its table is written."""
    with settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_steps(
        spark
    ) as materialize_result:
        yield materialize_result


def total_bytes(df: DataFrame, text_col: str) -> int:
    """Return a column's total size in UTF-8 bytes, using one scan and no shuffle of the text."""
    return df.agg(F.sum(octet_length(quoted(text_col)))).first()[0] or 0


def require_positive(**parameters: int) -> None:
    """Raise ``ValueError`` for any parameter below 1, to fail fast before a job starts."""
    for name, value in parameters.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1")
