"""Units of work tracked in the control log.

A unit is keyed by (activity, ref_date) and is complete once it has a SUCCESS entry. Staging has
one unit per sender, file type and date; the warehouse has one per feed and date.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from firmlake.feeds import Feed
from firmlake.functions.file_names import is_staging_candidate, parse_file_name
from firmlake.scratch import materialize
from firmlake.sources.loads import SUCCESS

UNIT_KEYS = ["activity", "ref_date"]
STAGING_PREFIX = "ODSIngest_"
WAREHOUSE_PREFIX = "DWIngest_"


def staging_activity(file_name: Column) -> Column:
    """Return a file's staging activity name, or null if the file name has too few parts."""
    fields = parse_file_name(file_name)
    return concat(
        lit(STAGING_PREFIX), fields["company_name"], lit("_"), fields["file_type"]
    )


def with_staging_unit(uploads: DataFrame) -> DataFrame:
    """Add the parsed file name fields and ``activity``, which is null for files staging skips."""
    return uploads.withColumns(_staging_unit_columns())


@cache
def _staging_unit_columns() -> dict[str, Column]:
    """Build the staging unit columns. Cached because this takes hundreds of JVM calls."""
    name = col("file_name")
    activity = when(is_staging_candidate(col("folder"), name), staging_activity(name))
    return parse_file_name(name) | {"activity": activity}


def warehouse_activity(feed: Feed) -> Column:
    """Return the warehouse load activity name for the feed and the row's ``ref_date``."""
    return concat(lit(f"{WAREHOUSE_PREFIX}{feed.label}_"), "ref_date")


def filter_successful_entries(control_log: DataFrame) -> DataFrame:
    """Keep only SUCCESS entries. Other statuses neither complete nor reopen a unit."""
    return control_log.filter(col("status") == SUCCESS)


def filter_successful_staging_entries(control_log: DataFrame) -> DataFrame:
    """Keep only the entries for successfully staged files."""
    return filter_successful_entries(control_log).filter(
        col("activity").startswith(STAGING_PREFIX)
    )


def get_loaded_dates(control_log: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's dates loaded into the warehouse, with ``loaded_at`` and ``loaded_through``.

    ``loaded_through`` is the high-water mark: the staging time up to which the date's documents
    have been loaded. Entries without one fall back to the time they were logged.
    """
    return (
        filter_successful_entries(control_log)
        # Unlike the exact match, the prefix filter is pushed down, so the scan skips staging entries.
        .filter(col("activity").startswith(WAREHOUSE_PREFIX))
        .filter(col("activity") == warehouse_activity(feed))
        .groupBy("ref_date")
        .agg(
            F.max("load_timestamp").alias("loaded_at"),
            F.max(coalesce("loaded_through", "load_timestamp")).alias("loaded_through"),
        )
    )


def with_load_state(staged: DataFrame, control_log: DataFrame, feed: Feed) -> DataFrame:
    """Add ``is_loaded``, flagging rows that the control log records as loaded into the warehouse.

    The dates are materialized first so that the optimizer knows they are small enough to
    broadcast, which avoids shuffling the documents.
    """
    dates = materialize(
        get_loaded_dates(control_log, feed).select("ref_date", "loaded_through")
    )
    is_loaded = expr("(load_timestamp <= loaded_through) IS TRUE").alias("is_loaded")
    return staged.join(dates, "ref_date", "left").select(*staged.columns, is_loaded)
