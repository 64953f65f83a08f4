"""Change detection between consecutive company snapshots.

Late-arriving files are ordered by ``ref_date``. Comparisons are null-safe, and strings must match
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from firmlake.feeds import COMPANY_FEED
from firmlake.plans.companies.documents import (
    ATTRIBUTE_COLUMNS,
    get_daily_companies,
    extract_stock_listings,
)
from firmlake.sources.lake import Lake

TRACKED_COLUMNS = (
    "primary_name",
    "registered_name",
    "sic_id",
    "primary_address_country",
    "primary_address_street",
    "postal_code",
)


def _company_history_window() -> WindowSpec:
    return Window.partitionBy("duns").orderBy("ref_date")


def _detect_state_changes(snapshots: DataFrame, state: Column) -> DataFrame:
    """Return ``old`` and ``new`` for each date when a company's state first appears or changes."""
    return (
        snapshots.select("duns", "ref_date", state.alias("new"))
        .withColumn(
            "previous_ref_date", lag("ref_date").over(_company_history_window())
        )
        .withColumn("old", lag("new").over(_company_history_window()))
        .filter(~col("new").eqNullSafe(col("old")))
    )


def company_history(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Write the SCD Type 2 company history with contiguous validity ranges.

    A new version starts when any of ``TRACKED_COLUMNS`` differs from the previous snapshot.
    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    snapshots = get_daily_companies(lake.staged(COMPANY_FEED), *TRACKED_COLUMNS)
    versions = _detect_state_changes(snapshots, struct(*TRACKED_COLUMNS)).select(
        "duns",
        col("ref_date").alias("valid_from"),
        lead("ref_date").over(_company_history_window()).alias("valid_to"),
        "new.*",
    )
    return lake.publish("company_history", versions)


def company_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List column-level changes between each company's consecutive snapshots.

    Returns one row per company, date and changed column with the old and new values as strings,
    so that consumers can apply or review changes without comparing whole tables.
    """
    snapshots = get_daily_companies(
        Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED), *ATTRIBUTE_COLUMNS
    )
    values = array(*[col(name).cast("string") for name in ATTRIBUTE_COLUMNS])
    column_comparisons = arrays_zip(
        lit(ATTRIBUTE_COLUMNS).alias("column_name"),
        col("old").alias("old_value"),
        col("new").alias("new_value"),
    )
    return (
        _detect_state_changes(snapshots, values)
        .filter(col("previous_ref_date").isNotNull())
        .select("duns", "ref_date", "previous_ref_date", inline(column_comparisons))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "duns",
            "ref_date",
            "column_name",
            "previous_ref_date",
            "old_value",
            "new_value",
        )
    )


def listing_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find new listings and delistings between each company's consecutive snapshots.

    Returns one row per listing present in only one of the two snapshots, with ``change`` set to
    listed or delisted. Ordering and duplicates within a document are ignored.
    """
    listings = F.filter(
        extract_stock_listings(),
        lambda _, i: get("raw_data.stockExchanges", i).isNotNull(),
    )
    snapshots = get_daily_companies(
        Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED), listings=listings
    )
    changes = expr(
        "map('listed', array_except(new, old), 'delisted', array_except(old, new))"
    )
    key_columns = ["duns", "ref_date", "previous_ref_date"]
    return (
        _detect_state_changes(snapshots, coalesce("listings", array()))
        .select(*key_columns, explode(changes).alias("change", "found"))
        .select(*key_columns, "change", inline("found"))
    )
