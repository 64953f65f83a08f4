"""Delivery volume and timeliness. A delivery is one sender's data for one feed and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag

from firmlake.feeds import Feed
from firmlake.functions.dates import parse_compact_date
from firmlake.operators.latest import first_per_key
from firmlake.operators.validation import has_all_paths
from firmlake.sources.lake import Lake

SENDER_KEYS = ["feed", "company_name"]


def with_lag(deliveries: DataFrame) -> DataFrame:
    """Add ``day`` (parsed ``ref_date``) and ``lag_days`` to ``loaded_at``; null for invalid dates."""
    return deliveries.withColumn("day", parse_compact_date(col("ref_date"))).withColumn(
        "lag_days", datediff(col("loaded_at").cast("date"), "day")
    )


def get_delivery_volumes(lake: Lake) -> DataFrame:
    """Return document count, invalid count and lag per delivery, using each file's first load."""

    def flag_valid_documents(staged: DataFrame, feed: Feed) -> DataFrame:
        is_valid = has_all_paths(staged, feed.mandatory).alias("is_valid")
        return staged.select(
            "company_name", "ref_date", "file_name", "load_timestamp", is_valid
        )

    file_keys = [*SENDER_KEYS, "ref_date", "file_name"]
    loads = (
        lake.across_feeds(flag_valid_documents)
        .groupBy(*file_keys, "load_timestamp")
        .agg(count("*").alias("documents"), count_if(~col("is_valid")).alias("invalid"))
    )
    return with_lag(
        first_per_key(loads, file_keys, ["load_timestamp"])
        .groupBy(*SENDER_KEYS, "ref_date")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("invalid").alias("invalid"),
            F.min("load_timestamp").alias("loaded_at"),
        )
    )


def delivery_timeliness(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    allowed_days: int = 1,
) -> DataFrame:
    """Report staging lag and the longest gap between deliveries per sender and feed.

    A delivery is late if it was first staged more than ``allowed_days`` after its reference date.
    Invalid dates are excluded.
    """
    deliveries = with_lag(
        Lake(spark, data_dir, lake_dir)
        .provenance()
        .groupBy(*SENDER_KEYS, "ref_date")
        .agg(F.min("load_timestamp").alias("loaded_at"))
    ).dropna(subset="day")
    previous_day = lag("day").over(Window.partitionBy(*SENDER_KEYS).orderBy("day"))
    return (
        deliveries.withColumn("gap_days", datediff("day", previous_day))
        .groupBy(*SENDER_KEYS)
        .agg(
            count("*").alias("deliveries"),
            count_if(col("lag_days") > allowed_days).alias("late_deliveries"),
            F.max("lag_days").alias("max_lag_days"),
            F.max("ref_date").alias("last_ref_date"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )
