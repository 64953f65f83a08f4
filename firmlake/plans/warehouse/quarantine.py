"""Jobs that rebuild the quarantine table and replay quarantined documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from firmlake.feeds import (
    COMPANY_FEED,
    FEEDS,
    INDUSTRY_CODES,
    STOCK_EXCHANGES,
    Feed,
    TableSpec,
)
from firmlake.functions.json_values import cast_to_schema, parse_document
from firmlake.operators.flatten import row_count
from firmlake.operators.validation import has_all_paths
from firmlake.parallel import parallel_map
from firmlake.plans.warehouse.tables import rebuild_table
from firmlake.plans.warehouse.targets import WAIVERS, Target, read_quarantine
from firmlake.scratch import materialize_with_metrics
from firmlake.sources.folders import date_filter
from firmlake.sources.lake import Lake
from firmlake.sources.loads import TableWrite

REPLAY_STEP = "replay"


def quarantine_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Rebuild the quarantine table from all staged documents of both feeds.

    Returns one row per invalid document with its provenance, quarantine reason and comma-separated
    missing paths. Empty strings count as present, and released documents are not quarantined again.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    parallel_map(spark, lambda feed: rebuild_table(lake, feed), FEEDS)
    provenance_cols = ["feed", "staged_id", "company_name", "file_name", "ref_date"]
    return read_quarantine(lake).select(
        *provenance_cols, "quarantine_reason", "missing_fields"
    )


def replay_quarantine(lake: Lake, feed: Feed, waived_path: str) -> DataFrame:
    """Release a feed's quarantined documents that are missing only the waived path.

    A single commit appends them to the warehouse, removes them from the quarantine and records the
    waiver for all documents staged up to the latest released one. Returns the documents that were
    quarantined before the replay, with a ``released`` flag.
    """
    required_paths = feed.waiving(waived_path).mandatory
    if not lake.has_loaded(Target(feed).place):
        rebuild_table(lake, feed)
    quarantine_df = Target(feed).stored(lake)
    document = cast_to_schema(parse_document(col("raw_json")), feed.ruled_schema)
    parsed_df = quarantine_df.withColumn("raw_data", document)
    is_released = col("released")
    replay_df, metrics = materialize_with_metrics(
        parsed_df.withColumn("released", has_all_paths(parsed_df, required_paths)),
        dates=collect_set(when(is_released, col("ref_date"))),
        through=F.max(when(is_released, col("load_timestamp"))).cast("string"),
    )
    if dates := metrics["dates"]:
        validated_df = replay_df.withColumn("is_admitted", is_released)
        writes = [
            TableWrite(table.name, Target(feed, table).rows(validated_df))
            for table in feed.tables
        ]
        remaining_df = replay_df.filter(date_filter(dates) & ~is_released).select(
            quarantine_df.columns
        )
        writes.append(TableWrite(Target(feed).place, remaining_df, replaces=dates))
        waiver = {
            "feed": feed.name,
            "path": waived_path,
            "staged_through": metrics["through"],
        }
        lake.load(
            lake.load_id(f"{REPLAY_STEP}-{feed.name}"), writes, notes={WAIVERS: waiver}
        )
    return replay_df


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    waived_path: str = "primaryAddress.addressRegion.name",
) -> DataFrame:
    """Waive one mandatory company field and release the quarantined documents that become valid.

    If the lake has no quarantine, it is first built from all invalid company documents. Returns one
    row per previously quarantined company document: whether it was released, and how many industry
    and stock rows it added. Repeating the replay releases nothing.
    """
    replay_df = replay_quarantine(
        Lake(spark, data_dir, lake_dir, shards), COMPANY_FEED, waived_path
    )

    def count_added_rows(table: TableSpec) -> Column:
        return when(col("released"), row_count(replay_df, table)).otherwise(0)

    return replay_df.select(
        "staged_id",
        "ref_date",
        "raw_data.duns",
        "released",
        count_added_rows(INDUSTRY_CODES).alias("industry_rows"),
        count_added_rows(STOCK_EXCHANGES).alias("stock_rows"),
    )
