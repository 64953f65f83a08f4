"""Stock listings of current companies.

Listings are read from each company's current document. Joining the warehouse tables instead would
fan out a company's rows with every redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.operators.skew import salted_join
from firmlake.plans.companies.documents import (
    RECENCY_COLUMNS,
    company_rows,
    get_current_companies,
    current_of,
    extract_stock_listings,
)
from firmlake.plans.families.trees import get_current_members
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake


def _get_listed_companies(lake: Lake, *columns: str) -> DataFrame:
    """Return current companies that have ``listings``.

    Documents without listings still take part in deduplication, with only key and recency columns.
    """
    companies_df = company_rows(
        lake.staged(COMPANY_FEED), *columns, listings=extract_stock_listings()
    )
    payload = when(array_size("listings") > 0, struct(*columns, "listings"))
    current_df = current_of(
        companies_df.select("duns", *RECENCY_COLUMNS, payload.alias("listed"))
    )
    return current_df.filter("listed IS NOT NULL").select("duns", "listed.*")


def _distinct_listing_values(field: str) -> Column:
    """Return the distinct non-null values of ``field`` across a company's listings."""
    return array_distinct(array_compact(col("listings")[field]))


def app_stocks_by_company(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Rebuild the stocks mart with one row per listing in each company's current document.

    Each row has the company's DUNS, name and country, plus the ticker, exchange and exchange
    country. Unlisted companies are excluded.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    columns = ["primary_name", "primary_address_country"]
    mart_df = _get_listed_companies(lake, *columns).select(
        "duns", *columns, inline("listings")
    )
    return lake.publish("app_stocks_by_company", mart_df)


def listings_per_company(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarize the listings, exchanges, countries and tickers of each listed company.

    Exchanges, countries and tickers are deduplicated. Tickers are sorted and comma-separated.
    """
    return _get_listed_companies(
        Lake(spark, data_dir, lake_dir), "primary_name"
    ).select(
        "duns",
        "primary_name",
        array_size("listings").cast("long").alias("listings"),
        array_size(_distinct_listing_values("exchange_name"))
        .cast("long")
        .alias("exchanges"),
        array_size(_distinct_listing_values("country")).cast("long").alias("countries"),
        array_join(sort_array(_distinct_listing_values("stock_name")), ",").alias(
            "tickers"
        ),
    )


def exchange_rollup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count current listings and listed companies per exchange, per country and in total.

    ``level`` is ``exchange``, ``country`` or ``total``, and distinguishes subtotal rows from rows
    with an unknown exchange.
    """
    listings_df = _get_listed_companies(Lake(spark, data_dir, lake_dir)).select(
        "duns", inline("listings")
    )
    count_exprs = [
        count("*").alias("listings"),
        count_distinct("duns").alias("companies"),
    ]
    exchange_keys = ["country", "exchange_name"]
    level = when(grouping("exchange_name") == 0, "exchange").otherwise("country")
    grouped = listings_df.groupingSets([exchange_keys, ["country"]], *exchange_keys)
    subtotals_df = grouped.agg(level.alias("level"), *count_exprs)
    # Compute the grand total separately, since a rollup returns no rows on empty input.
    total_df = listings_df.agg(lit("total").alias("level"), *count_exprs)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "level", *exchange_keys, "listings", "companies"
    )


def industry_geography_cube(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count current companies and the fraction listed, by country, industry and legal form.

    ``rolled_up`` is a bitmask of the dimensions aggregated away: 4 for country, 2 for industry and
    1 for legal form. The cube runs on pre-aggregated counts rather than individual company rows.
    """
    column_renames = {
        "primary_address_country": "country",
        "business_entity_type": "entity_type",
    }
    is_listed = array_size("raw_data.stockExchanges.tickerName") > 0
    staged_df = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    dimensions = ["country", "sic_id", "entity_type"]
    return (
        get_current_companies(staged_df, "sic_id", *column_renames, is_listed=is_listed)
        .withColumnsRenamed(column_renames)
        .groupBy(*dimensions)
        .agg(count("*").alias("companies"), count_if("is_listed").alias("listed"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("companies").alias("companies"),
            F.sum("listed").alias("listed"),
        )
        .select("rolled_up", *dimensions, "companies", "listed")
        .withColumn("listed_share", col("listed") / col("companies"))
    )


def stocks_by_family(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate listings by family, excluding families with no listings.

    Returns counts of current members, listed members, listings and distinct exchanges. A company
    is counted in every family it belongs to.
    """
    lake = Lake(spark, data_dir, lake_dir)
    members_df = materialize(get_current_members(lake.staged(FAMILY_TREE_FEED)))
    listed_df = _get_listed_companies(lake).select(
        "duns",
        array_size("listings").alias("listings"),
        _distinct_listing_values("exchange_name").alias("exchanges"),
    )
    # Each member explodes to one row per exchange; count only the first to avoid double counting.
    is_first_row = zeroifnull("position") == 0
    return (
        salted_join(members_df, listed_df, ["duns"], "left")
        .select("*", posexplode_outer("exchanges").alias("position", "exchange"))
        .groupBy("global_duns")
        .agg(
            count_if(is_first_row).alias("members"),
            count_if(is_first_row & col("listings").isNotNull()).alias(
                "listed_members"
            ),
            F.sum(when(is_first_row, col("listings"))).alias("listings"),
            count_distinct("exchange").alias("exchanges"),
        )
        .filter(col("listed_members") > 0)
    )
