"""Reports on why documents are quarantined and whether later valid documents resolve them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, split, when

from firmlake.feeds import COMPANY_FEED, Feed
from firmlake.operators.as_of import as_of_join
from firmlake.operators.skew import measure_key_skew
from firmlake.operators.validation import has_all_paths, missing_paths
from firmlake.sources.lake import Lake


def quarantine_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report which mandatory fields are missing from each sender's documents.

    Returns one row per feed, sender and field path, with the count and share of the sender's
    documents ``missing`` that field, and the count missing only that field.
    """

    def select_missing_paths(staged: DataFrame, feed: Feed) -> DataFrame:
        return staged.select(
            "company_name", missing_paths(staged, feed.mandatory).alias("paths")
        )

    # Pre-aggregate so the window sums only one row per sender and combination of missing paths.
    sender_keys = ["feed", "company_name"]
    only_missing_count = when(
        col("paths") == col("field_path"), col("count")
    ).otherwise(0)
    return (
        Lake(spark, data_dir, lake_dir)
        .across_feeds(select_missing_paths)
        .groupBy(*sender_keys, "paths")
        .count()
        .withColumn("documents", F.sum("count").over(Window.partitionBy(*sender_keys)))
        .filter("paths != ''")
        .withColumn("field_path", explode(split("paths", ",")))
        .groupBy(*sender_keys, "field_path")
        .agg(
            F.sum("count").alias("missing"),
            F.sum(only_missing_count).alias("only_missing"),
            F.max("documents").alias("documents"),
        )
        .withColumn("missing_share", col("missing") / col("documents"))
    )


def quarantine_resolution(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the resolving document and time to resolution for each invalid company document.

    The resolving document is the next valid one loaded for the same company, from any sender.
    ``status`` is resolved, open, or unidentified if the document has no DUNS number.
    """
    staged = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    is_valid = has_all_paths(staged, COMPANY_FEED.mandatory)
    loaded_at = col("load_timestamp")
    invalid = staged.filter(~is_valid).select("staged_id", "raw_data.duns", loaded_at)
    valid_loads = (
        staged.filter(is_valid)
        .groupBy("raw_data.duns", loaded_at)
        .agg(F.min("staged_id").alias("resolved_by"))
        .withColumn("resolved_at", loaded_at)
    )
    minute_bucket = expr(
        "(load_timestamp - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL 1 MINUTE"
    )
    status = (
        when(col("duns").isNull(), "unidentified")
        .when(col("resolved_by").isNotNull(), "resolved")
        .otherwise("open")
    )
    skew = measure_key_skew(staged.select("raw_data.duns").dropna(), ["duns"])
    period = (
        when(skew.slice_count(["duns"]) > 1, minute_bucket) if skew.slices else None
    )
    matched = as_of_join(
        invalid,
        valid_loads,
        "duns",
        "load_timestamp",
        period,
        forward=True,
        strict=True,
    )
    return matched.select(
        "staged_id",
        "duns",
        status.alias("status"),
        "resolved_by",
        "resolved_at",
        (col("resolved_at") - loaded_at).cast("long").alias("wait_seconds"),
    )
