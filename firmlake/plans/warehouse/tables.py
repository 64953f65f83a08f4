"""Full rebuilds of the warehouse tables from all staged documents, ignoring the control log.

Each job makes a single pass, reads only the mandatory and whitelisted fields, and overwrites the
table that incremental loads write to. Values are unchanged, and documents and array elements are
not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from firmlake.feeds import (
    COMPANY_FEED,
    COMPANY_DATA,
    FAMILY_MEMBERS,
    FAMILY_TREES,
    INDUSTRY_CODES,
    STOCK_EXCHANGES,
    FAMILY_TREE_FEED,
    Feed,
    TableSpec,
)
from firmlake.operators.flatten import flatten
from firmlake.operators.validation import filter_valid_documents
from firmlake.plans.warehouse.targets import Target, validate_staged_rows
from firmlake.sources.folders import rebalance_by_date
from firmlake.sources.lake import Lake
from firmlake.sources.loads import ALL_DATES, TableWrite

REBUILD_STEP = "rebuild"


def rebuild_table(lake: Lake, feed: Feed, table: TableSpec | None = None) -> DataFrame:
    """Overwrite a feed's table (by default its quarantine partition) and return the stored rows."""
    target = Target(feed, table)
    target_df = target.rows(validate_staged_rows(lake, lake.delivered(feed), feed))
    load_id = lake.load_id(f"{REBUILD_STEP}-{feed.name}-{target.name}")
    lake.load(
        load_id, [TableWrite(target.place, rebalance_by_date(target_df), ALL_DATES)]
    )
    return lake.read_by_date(target.place, target_df.schema).drop("ref_date")


def is_rebuilt(lake: Lake, feed: Feed) -> bool:
    """Return whether a rebuild of the feed may have loaded documents not in the control log."""
    return bool(lake.loads(f"{REBUILD_STEP}-{feed.name}"))


def dw_company_data(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Build the company table: one row per valid company document."""
    return rebuild_table(
        Lake(spark, data_dir, lake_dir, shards), COMPANY_FEED, COMPANY_DATA
    )


def dw_industry_code(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Build the industry-code table: one row per code of each valid company document."""
    return rebuild_table(
        Lake(spark, data_dir, lake_dir, shards), COMPANY_FEED, INDUSTRY_CODES
    )


def dw_stock_exchanges(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Build the stock-exchange table: one row per listing of each valid company document."""
    return rebuild_table(
        Lake(spark, data_dir, lake_dir, shards), COMPANY_FEED, STOCK_EXCHANGES
    )


def dw_family_tree(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Build the tree header table: one row per valid tree document, with or without members."""
    return rebuild_table(
        Lake(spark, data_dir, lake_dir, shards), FAMILY_TREE_FEED, FAMILY_TREES
    )


def dw_family_tree_members(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Build the member table: one row per member of each valid tree document."""
    return rebuild_table(
        Lake(spark, data_dir, lake_dir, shards), FAMILY_TREE_FEED, FAMILY_MEMBERS
    )


def listings_outer_flatten(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Explode listings with their positions; a document with none yields one row at position 0."""
    valid_df = filter_valid_documents(
        Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED), COMPANY_FEED
    )
    return flatten(
        valid_df, STOCK_EXCHANGES, ["staged_id"], position="listing_no", outer=True
    )


def industry_code_arrays(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Store each valid document's industry codes and priorities as two parallel arrays.

    Returns the arrays as ``|``-delimited strings, with null elements rendered as empty strings.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    arrays_df = filter_valid_documents(lake.staged(COMPANY_FEED), COMPANY_FEED).select(
        "staged_id",
        "raw_data.duns",
        col("raw_data.industryCodes.code").alias("codes"),
        col("raw_data.industryCodes.priority").alias("priorities"),
    )
    return lake.publish("industry_code_arrays", arrays_df).select(
        "staged_id",
        "duns",
        array_join("codes", "|", "").alias("codes"),
        array_join(col("priorities").cast("array<string>"), "|", "").alias(
            "priorities"
        ),
        array_size("codes").alias("code_count"),
    )
