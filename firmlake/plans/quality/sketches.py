"""Estimates from bounded-size sketches, for capacity planning without shuffling the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.operators.union import union_all
from firmlake.sources.lake import Lake

COMPANY_SKETCHES = "company_sketches"
PERCENTILES = (50, 90, 95, 99)

# A theta sketch of 2^14 hashes takes at most 128 KiB and has a standard error of 0.8%.
_LG_SKETCH_ENTRIES = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_RANK_ACCURACY = 2_000


def approx_distinct_companies(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store a sketch per date and estimate daily and cumulative distinct company counts.

    A theta sketch depends only on the set of DUNS numbers, not on their order or duplicates.
    """
    lake = Lake(spark, data_dir, lake_dir)
    duns = col("raw_data.duns")
    # Hash first because the sketch ignores empty strings.
    duns_hash = when(duns.isNotNull(), xxhash64(duns))
    daily_sketches = (
        lake.staged(COMPANY_FEED)
        .groupBy("ref_date")
        .agg(
            count("*").alias("documents"),
            theta_sketch_agg(duns_hash, _LG_SKETCH_ENTRIES).alias("sketch"),
        )
    )
    # The unpartitioned window holds one bounded-size sketch per date, regardless of document count.
    cumulative_window = Window.orderBy("ref_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_sketch = theta_union_agg("sketch", _LG_SKETCH_ENTRIES).over(
        cumulative_window
    )
    return lake.publish(COMPANY_SKETCHES, daily_sketches).select(
        "ref_date",
        "documents",
        theta_sketch_estimate("sketch").alias("companies"),
        theta_sketch_estimate(cumulative_sketch).alias("companies_to_date"),
    )


def estimate_distinct_companies(
    lake: Lake, first_date: str, last_date: str
) -> DataFrame:
    """Estimate the distinct company count for a date range using only the stored sketches."""
    sketches = lake.published(COMPANY_SKETCHES)
    merged_sketch = theta_union_agg("sketch", _LG_SKETCH_ENTRIES)
    in_range = sketches.filter(col("ref_date").between(first_date, last_date))
    return in_range.agg(theta_sketch_estimate(merged_sketch).alias("companies"))


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of upload bytes, documents per staged file and members per tree page.

    Use these to size shards and identify oversized deliveries. Counts and maxima are exact.
    """
    lake = Lake(spark, data_dir, lake_dir)
    member_count = zeroifnull(array_size("raw_data.familyTreeMembers.duns"))
    loads = lake.staged(COMPANY_FEED).groupBy("file_name", "load_timestamp")
    uploads = lake.uploads().read()
    upload_sizes = uploads.select("upload_id", octet_length("content").alias("size"))
    metrics = {
        "upload_bytes": upload_sizes.distinct(),
        "file_documents": loads.agg(count("*").alias("size")),
        "tree_members": lake.staged(FAMILY_TREE_FEED).select(
            member_count.alias("size")
        ),
    }
    sizes = union_all(
        df.select(lit(metric).alias("metric"), col("size").cast("long"))
        for metric, df in metrics.items()
    )
    estimates = percentile_approx(
        "size", [p / 100 for p in PERCENTILES], _RANK_ACCURACY
    )
    return (
        sizes.groupBy("metric")
        .agg(
            count("*").alias("observations"),
            F.max("size").alias("max_value"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("metric", "percentile", "observations", "max_value", "estimate")
    )


def approx_frequent_keys(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    min_share: float = 0.01,
) -> DataFrame:
    """Find DUNS numbers and senders that account for at least ``min_share`` of staged documents.

    The count error is under a tenth of that share and the threshold is three quarters of it, so
    every key above ``min_share`` is returned, and none below half of it.
    """
    max_items_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    staged = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    return (
        staged.select("raw_data.duns", "company_name")
        .unpivot([], ["duns", "company_name"], "key_kind", "key_value")
        .groupBy("key_kind")
        .agg(
            count("*").alias("total_documents"),
            expr(f"approx_top_k(key_value, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .select(
            "key_kind",
            inline("frequent").alias("key_value", "documents"),
            "total_documents",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("documents") >= col("total_documents") * min_share * 0.75)
    )
