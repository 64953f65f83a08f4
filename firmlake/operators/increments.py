"""Split a backlog into incremental batches to be merged sequentially."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from firmlake.functions.dates import timestamp_ntz_literal


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int, since: str | None = None
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` similarly sized batches, ordered by a TIMESTAMP_NTZ column.

    Rows with equal timestamps stay in the same batch. Each batch is a plain range filter, which
    allows predicate pushdown. ``since`` is an inclusive lower bound, such as "2026-01-31 22:00",
    used to skip rows processed by earlier runs.
    """
    timestamp = col(time_col)
    if since is not None:
        df = df.filter(
            timestamp
            >= timestamp_ntz_literal(datetime.fromisoformat(since).isoformat())
        )
    if num_batches < 1:
        raise ValueError("there must be at least one increment")
    if num_batches == 1:
        return [df]
    quantiles = percentile_approx(
        time_col, [i / num_batches for i in range(1, num_batches)], 1000
    )
    bound_strings = df.agg(quantiles.cast("array<string>")).first()[0]
    if bound_strings is None:
        return [df] * num_batches
    bounds = [timestamp_ntz_literal(text) for text in bound_strings]
    inner_ranges = [
        (timestamp > lower) & (timestamp <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        df.filter(predicate)
        for predicate in (timestamp <= bounds[0], *inner_ranges, timestamp > bounds[-1])
    ]
