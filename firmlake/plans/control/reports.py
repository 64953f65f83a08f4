"""Reports that reconcile the control log with staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, greatest, row_number, when

from firmlake.feeds import Feed
from firmlake.plans.control.units import (
    get_loaded_dates,
    filter_successful_staging_entries,
)
from firmlake.sources.lake import Lake


def staged_date_listing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List each feed's staged dates in processing order, with their size and load state.

    Returns each date's lexicographic rank, file and document counts, and latest warehouse load
    time. Dates that have never been loaded are flagged as ``pending``.
    """
    lake = Lake(spark, data_dir, lake_dir)
    control_log = lake.control_log()

    def summarize_dates(staged: DataFrame, feed: Feed) -> DataFrame:
        return (
            staged.groupBy("ref_date")
            .agg(
                count_distinct("file_name").alias("files"),
                count("*").alias("documents"),
            )
            .join(get_loaded_dates(control_log, feed), "ref_date", "left")
        )

    return lake.across_feeds(summarize_dates).select(
        "feed",
        "ref_date",
        row_number()
        .over(Window.partitionBy("feed").orderBy("ref_date"))
        .alias("date_rank"),
        "files",
        "documents",
        "loaded_at",
        col("loaded_at").isNull().alias("pending"),
    )


def control_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find files that are staged but not logged, logged without data, or loaded more than once.

    Returns one row per file name with its document, load and log entry counts, and a ``finding``
    of unlogged, no_documents, repeated or ok.
    """
    lake = Lake(spark, data_dir, lake_dir)
    staged = (
        lake.provenance()
        .groupBy("file_name")
        .agg(
            count("*").alias("documents"),
            count_distinct("load_timestamp").alias("loads"),
        )
    )
    logged = (
        filter_successful_staging_entries(lake.control_log())
        .groupBy("file_name")
        .agg(count_distinct("load_timestamp").alias("log_entries"))
    )
    finding = (
        when(col("log_entries") == 0, "unlogged")
        .when(col("documents") == 0, "no_documents")
        .when(greatest("loads", "log_entries") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        staged.join(logged, "file_name", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )
