"""Migration from a legacy loader that stored its staging data in plain date folders.

The data folder holds the legacy loader's state. Each part is optional:

- ``ods_datablocks_raw/`` and ``ods_familytree_raw/``: one sub-folder of Parquet files per date,
  with company_name, file_name, load_timestamp and a ``raw_data`` column with an inferred schema;
- ``control_log/``: Parquet files with file_name, activity, status and load_timestamp.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType, TimestampType

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.dates import to_utc_ntz
from firmlake.functions.file_names import parse_file_name
from firmlake.functions.hashing import generate_row_id
from firmlake.operators.union import union_all
from firmlake.operators.validation import has_all_paths
from firmlake.parallel import parallel_map
from firmlake.plans.control.units import (
    UNIT_KEYS,
    get_loaded_dates,
    filter_successful_staging_entries,
)
from firmlake.plans.staging.ingest import MIGRATION_STEP
from firmlake.sources import folders
from firmlake.sources.lake import Lake, conform_to_staging_schema
from firmlake.sources.loads import CONTROL_LOG, TableWrite


def _utc_load_time(df: DataFrame) -> Column:
    is_tz_aware = isinstance(df.schema["load_timestamp"].dataType, TimestampType)
    return to_utc_ntz(col("load_timestamp")) if is_tz_aware else col("load_timestamp")


def _read_batches_by_schema(spark: SparkSession, table_folder: str) -> list[DataFrame]:
    """Read a table's date folders into one DataFrame per schema, since types may conflict."""

    def read_schema(folder: str) -> StructType:
        return spark.read.parquet(folders.pattern(folder, ""), mergeSchema=True).schema

    date_folders = folders.find_paths(spark, table_folder, "[!_.]*")
    paths_by_schema = defaultdict(list)
    for folder, schema in zip(
        date_folders, parallel_map(spark, read_schema, date_folders)
    ):
        paths_by_schema[schema].append(folders.pattern(folder, ""))
    return [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def _convert_to_staging_rows(batch: DataFrame, feed: Feed) -> DataFrame:
    provenance = {
        "staged_id": generate_row_id(
            col("_metadata.file_path"), col("_metadata.row_index")
        ),
        "load_timestamp": _utc_load_time(batch),
        "ref_date": coalesce(parse_file_name(col("file_name"))["ref_date"], lit("")),
    }
    return conform_to_staging_schema(batch.withColumns(provenance), feed)


def _read_externally_staged_units(lake: Lake) -> DataFrame | None:
    """Return the units that the legacy loader logged as staged, or None if it has no log."""
    if not folders.find_paths(lake.spark, lake.data_dir, CONTROL_LOG):
        return None
    legacy_log = lake.spark.read.parquet(
        f"{lake.data_dir}/{CONTROL_LOG}", pathGlobFilter="*.parquet"
    )
    return (
        filter_successful_staging_entries(legacy_log)
        .withColumn("ref_date", parse_file_name(col("file_name"))["ref_date"])
        .dropna(subset="ref_date")
        .groupBy(*UNIT_KEYS)
        .agg(F.min("file_name").alias("file_name"))
    )


def staging_takeover(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Run a one-time migration of a legacy loader's staged documents and log into the lake.

    Documents are cast to the declared schema, with all other fields preserved as JSON text. Logged
    files are never restaged. Rows from an unlogged file may be incomplete, and are retained until
    staging that file replaces them. All dates are left pending, so the next warehouse load builds
    complete tables. Returns one row per feed and date in the lake, with counts of files, documents
    and valid documents, and whether its warehouse load is still pending.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def build_table_write(feed: Feed) -> TableWrite:
        batches = _read_batches_by_schema(spark, f"{data_dir}/{feed.staging_table}")
        dfs = [
            lake.stored_documents(feed, []),
            *(_convert_to_staging_rows(batch, feed) for batch in batches),
        ]
        return TableWrite(feed.staging_table, union_all(dfs))

    if not lake.loads(MIGRATION_STEP):
        lake.load(
            lake.load_id(MIGRATION_STEP),
            list(map(build_table_write, FEEDS)),
            _read_externally_staged_units(lake),
        )
    control_log = lake.control_log()

    def summarize_by_date(staged: DataFrame, feed: Feed) -> DataFrame:
        counts = staged.groupBy("ref_date").agg(
            count_distinct("file_name").alias("files"),
            count("*").alias("documents"),
            count_if(has_all_paths(staged, feed.mandatory)).alias("valid_documents"),
        )
        return counts.join(
            get_loaded_dates(control_log, feed), "ref_date", "left"
        ).select(*counts.columns, col("loaded_at").isNull().alias("pending"))

    return lake.across_feeds(summarize_by_date)
