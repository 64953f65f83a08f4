"""Mandatory-field checks on staged documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from firmlake.feeds import Feed
from firmlake.functions.paths import presence_sql


def _build_presence_checks(staged: DataFrame, paths: Iterable[str]) -> dict[str, str]:
    schema = staged.schema["raw_data"].dataType
    return {path: presence_sql(schema, path) for path in paths}


def has_all_paths(staged: DataFrame, paths: Iterable[str]) -> Column:
    """Return whether ``raw_data`` is non-null at every path (true if ``paths`` is empty).

    Uses a plain conjunction to allow predicate pushdown into Parquet scans.
    """
    return expr(" AND ".join(_build_presence_checks(staged, paths).values()) or "true")


def missing_paths(staged: DataFrame, paths: Iterable[str]) -> Column:
    """Return the paths that are null in ``raw_data``, comma-separated and in input order."""
    checks = _build_presence_checks(staged, paths)
    return concat_ws(",", *[when(expr(f"NOT {checks[path]}"), path) for path in checks])


def filter_valid_documents(staged: DataFrame, feed: Feed) -> DataFrame:
    """Keep staged rows that have all of the feed's mandatory fields. Empty strings are valid."""
    return staged.filter(has_all_paths(staged, feed.mandatory))
