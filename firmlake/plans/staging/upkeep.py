"""Staging table maintenance: compaction, load deduplication and schema merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    get,
    input_file_name,
    lit,
    min_by,
)

from firmlake.feeds import COMPANY_FEED, FEEDS, Feed
from firmlake.operators.union import union_all, union_merge_schemas
from firmlake.parallel import parallel_map
from firmlake.scratch import materialize_with_metrics
from firmlake.sources.lake import Lake
from firmlake.sources.loads import ALL_DATES

LEGACY_TABLE = "ods_datablocks_legacy"
COMPACTION_STEP = "compaction"
DEDUPLICATION_STEP = "deduplication"


def staging_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, shards: int = 2
) -> DataFrame:
    """Compact staging into one partition per feed and date with at most ``shards`` files each.

    All subsequent jobs read the new files. ``shards`` is also the number of write tasks per date,
    so size it for the largest partition. Returns each partition's row count, source file count,
    ID range and data file count, read back after the write.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def compact(feed: Feed) -> DataFrame:
        rewrite = lake.rewrite(feed, ALL_DATES)
        load_id = lake.load_id(f"{COMPACTION_STEP}-{feed.name}")
        lake.load(load_id, [rewrite.keeping(rewrite.rows)], notes=rewrite.note)
        return lake.stored_documents(feed).select(
            lit(feed.name).alias("feed"),
            "ref_date",
            "file_name",
            "staged_id",
            input_file_name().alias("data_file"),
        )

    return (
        union_all(parallel_map(spark, compact, FEEDS))
        .groupBy("feed", "ref_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_name").alias("source_files"),
            F.min("staged_id").alias("min_staged_id"),
            F.max("staged_id").alias("max_staged_id"),
            count_distinct("data_file").cast("int").alias("data_files"),
        )
    )


def staged_duplicate_repair(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Deduplicate staging by keeping each file's earliest load, and return the affected files.

    A load is all rows with the same file name and load timestamp. Duplicate documents within the
    retained load are preserved. Subsequent jobs and streams no longer see the removed loads;
    ``warehouse_repair`` deletes any of their rows already loaded into the warehouse.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def deduplicate(staged: DataFrame, feed: Feed) -> DataFrame:
        duplicate_files, metrics = materialize_with_metrics(
            _find_duplicate_files(staged), dates=collect_set("dates")
        )
        rewrite = lake.rewrite(
            feed, {date for dates in metrics["dates"] for date in dates}
        )
        deduplicated = rewrite.rows.join(duplicate_files, "file_name", "left").filter(
            "load_timestamp = coalesce(kept_load, load_timestamp)"
        )
        load_id = lake.load_id(f"{DEDUPLICATION_STEP}-{feed.name}")
        lake.load(load_id, [rewrite.keeping(deduplicated)], notes=rewrite.note)
        return duplicate_files.drop("dates")

    return lake.across_feeds(deduplicate)


def _find_duplicate_files(staged: DataFrame) -> DataFrame:
    first_load_row_count = min_by("count", "load_timestamp")
    return (
        staged.groupBy("file_name", "load_timestamp")
        .agg(count("*").alias("count"), collect_set("ref_date").alias("dates"))
        .groupBy("file_name")
        .agg(
            count("*").alias("loads"),
            F.min("load_timestamp").alias("kept_load"),
            first_load_row_count.alias("kept_rows"),
            (F.sum("count") - first_load_row_count).alias("removed_rows"),
            array_distinct(flatten(collect_set("dates"))).alias("dates"),
        )
        .filter(col("loads") > 1)
    )


def staged_schema_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Merge company documents staged under the legacy and current schemas into one table.

    For each row, returns fields affected by the merge: those missing from one schema or whose
    types differ between the two.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    merged = union_merge_schemas(
        lake.staged(COMPANY_FEED).withColumn("origin", lit("current")),
        lake.given(LEGACY_TABLE).withColumn("origin", lit("legacy")),
    )
    document = col("raw_data")
    return lake.publish("ods_datablocks_merged", merged).select(
        "origin",
        "staged_id",
        "ref_date",
        document.duns.alias("duns"),
        document.primaryName.alias("primary_name"),
        document.taxId.alias("tax_id"),
        document.legalEntityIdentifier.alias("legal_entity_identifier"),
        document.primaryAddress.postalCode.alias("postal_code"),
        document.primaryAddress.continentalRegion["name"].alias("continent"),
        document.businessEntityType.dnbCode.alias("business_dnb_code"),
        get(document.industryCodes.code, 0).alias("first_code"),
        get(document.industryCodes.typeDnBCode, 0).alias("first_type_dnb_code"),
        array_size(document.stockExchanges).alias("listings"),
    )
