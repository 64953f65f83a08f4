"""Select the latest rows per key without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, pmod, xxhash64

from firmlake.operators.skew import get_shuffle_partitions


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark also applies the one-row limit before the shuffle (a partial ``WindowGroupLimit``), so
    each task emits a single row per key, even for hot keys. All columns of that row are shuffled,
    so select only the required columns first.
    """
    return _top_row_per_key(df, keys, map(desc, order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key. See ``last_per_key``."""
    return _top_row_per_key(df, keys, map(asc, order_by))


def filter_to_max_per_key(
    df: DataFrame, keys: Sequence[str], column: str, spread_by: str
) -> DataFrame:
    """Return all rows with the maximum ``column`` value for their key.

    Each key is salted with a hash of ``spread_by``. Only the per-bucket maxima go to a single task,
    and each bucket is then filtered independently, so keys with many or wide rows stay distributed.
    """
    num_buckets = lit(get_shuffle_partitions(df))
    salted = df.withColumn("slice", pmod(xxhash64(spread_by), num_buckets))
    buckets_with_max = (
        salted.groupBy(*keys, "slice")
        .agg(F.max(column).alias(column))
        .withColumn("greatest", F.max(column).over(Window.partitionBy(*keys)))
        .filter(col(column) == col("greatest"))
    )
    return salted.join(buckets_with_max, [*keys, "slice", column], "left_semi").select(
        *df.columns
    )
