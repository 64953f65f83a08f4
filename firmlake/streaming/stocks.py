"""Incremental updates to the stocks mart from a stream of company documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, posexplode_outer, rank
from pyspark.sql.streaming import StreamingQuery

from firmlake.feeds import COMPANY_FEED
from firmlake.plans.companies.documents import (
    RECENCY_COLUMNS,
    company_rows,
    extract_stock_listings,
)
from firmlake.sources.keyed_table import KeyedTable
from firmlake.sources.lake import Lake
from firmlake.streaming.increments import read_document_stream, start

_SCHEMA = (
    "duns string, listing_no int, ref_date string, primary_name string, stock_name string, "
    "country string, exchange_name string, load_timestamp timestamp_ntz, staged_id bigint"
)


def _build_mart_rows(staged_df: DataFrame) -> DataFrame:
    """Explode each valid document into one row per stock listing.

    A document without listings produces a tombstone row with a null ``listing_no``, which deletes
    the company's listings and prevents older documents from restoring them.
    """
    return (
        company_rows(staged_df, "primary_name", listings=extract_stock_listings())
        .select("*", posexplode_outer("listings").alias("position", "listing"))
        .selectExpr(
            "duns",
            "position + 1 AS listing_no",
            "primary_name",
            "listing.*",
            *RECENCY_COLUMNS,
        )
    )


def _keep_latest_document(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of each company's latest document.

    Spark also applies the rank limit before the shuffle, so hot keys do not cause skew.
    """
    recency_window = Window.partitionBy("duns").orderBy(*map(desc, RECENCY_COLUMNS))
    ranked_df = rows.withColumn("rank", rank().over(recency_window))
    return ranked_df.filter("rank = 1").drop("rank").distinct()


def _get_mart_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("stocks_by_company", _SCHEMA, _keep_latest_document)


def start_stocks_mart(
    lake: Lake, staged_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges company documents into the mart, regardless of arrival order."""
    mart = _get_mart_table(lake)
    return start(
        lake,
        "stocks_mart",
        _build_mart_rows(staged_df),
        lambda batch_df, _: mart.merge(batch_df),
        trigger_interval,
    )


def stream_stocks_mart(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the stocks mart with newly staged documents and return its listings.

    Listings missing from a newer document are deleted, and older documents cannot restore them.
    """
    lake = Lake(spark, data_dir, lake_dir)
    start_stocks_mart(lake, read_document_stream(lake, COMPANY_FEED)).awaitTermination()
    mart_df = _get_mart_table(lake).read()
    return mart_df.filter(col("listing_no").isNotNull()).drop(
        "load_timestamp", "staged_id"
    )
