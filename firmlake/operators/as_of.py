"""As-of join: match each row to the nearest row in time with the same join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from firmlake.operators.skew import salt_hot_keys


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    period: Column | None = None,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Add the value columns of each row's nearest ``history`` row, or nulls if there is no match.

    The match has the same ``key`` and the latest ``time_col`` at or before the row's. ``forward``
    selects the earliest at or after it instead, and ``strict`` excludes exact time matches.
    ``history`` must have at most one row per key and time.

    Both sides are sorted together in a single shuffle. Hot keys are salted and their history is
    replicated to each salt bucket, which is cheap at date granularity. For finer timestamps, pass
    ``period``, an order-preserving bucketing of ``time_col`` that may be null for keys with a short
    history. No task then holds more than one period of a key's history.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    left, partition_cols = df, [key]
    right = history.dropna(subset=[key, time_col]).select(
        key, time_col, struct(*value_cols).alias("match")
    )
    if period is not None:
        left, right = [side.withColumn("period", period) for side in (left, right)]
        right = right.unionByName(
            _carry_across_periods(left, right, key, time_col, forward)
        )
        partition_cols.append("period")

    left, right, partition_cols = salt_hot_keys(left, right, partition_cols)
    is_left_row = col("match").isNull()
    order_by = _match_sort_order(time_col, forward), (
        is_left_row.desc() if strict else is_left_row.asc()
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn(
            "found",
            _previous_non_null(
                "match", Window.partitionBy(*partition_cols).orderBy(*order_by)
            ),
        )
        .filter(is_left_row)
        .select(*df.columns, "found.*")
    )


def _carry_across_periods(
    left: DataFrame, right: DataFrame, key: str, time_col: str, forward: bool
) -> DataFrame:
    """For each key and period, copy in the nearest history row from outside that period."""
    nearest_by = min_by if forward else max_by
    match_time = when(col("match").isNotNull(), col(time_col))
    period_window = Window.partitionBy(key).orderBy(
        _match_sort_order("period", forward)
    )
    return (
        right.unionByName(left.select(key, "period"), allowMissingColumns=True)
        .dropna(subset="period")
        .groupBy(key, "period")
        .agg(nearest_by(struct(time_col, "match"), match_time).alias("edge"))
        .withColumn("carried", _previous_non_null("edge", period_window))
        .dropna(subset="carried")
        .select(key, "period", "carried.*")
    )


def _match_sort_order(column: str, forward: bool) -> Column:
    """Return the sort order that places candidate matches before the rows they match."""
    return desc_nulls_first(column) if forward else asc_nulls_first(column)


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
