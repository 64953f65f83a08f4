"""End-to-end pipeline from the upload folder to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.parallel import run_in_parallel
from firmlake.plans.staging.archive import archive_uploads
from firmlake.plans.staging.ingest import stage_uploads
from firmlake.plans.warehouse.load import (
    load_pending_dates,
    count_loaded_rows,
    warehouse_target_names,
)
from firmlake.sources.lake import Lake
from firmlake.sources.loads import CONTROL_LOG
from firmlake.sources.rules import resolve_feeds


def full_load_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    rule_set: str | None = None,
) -> DataFrame:
    """Stage and archive new uploads, load all pending dates, and count the rows added.

    Each step resumes from the control log, so the same call handles initial loads, incremental
    loads and failure recovery. With ``rule_set``, the rule tables override the built-in mandatory
    fields and whitelist. Documents for a date that is already loaded are only staged;
    ``late_file_catchup`` loads them.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    feeds = resolve_feeds(lake, rule_set)
    uploads = lake.uploads()
    staging_load_ids = stage_uploads(lake, uploads).loads
    _, warehouse_load_ids = run_in_parallel(
        spark,
        lambda: archive_uploads(lake, uploads),
        lambda: load_pending_dates(lake, feeds),
    )
    targets = [
        *(feed.staging_table for feed in feeds),
        *warehouse_target_names(feeds),
        CONTROL_LOG,
    ]
    counts = count_loaded_rows(lake, staging_load_ids + warehouse_load_ids, targets)
    return counts.withColumnRenamed("row_count", "rows_added")


def control_register(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Process all pending staging and warehouse units, and return their new control log entries.

    A unit is logged only after its rows are written. Existing entries are left unchanged.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    load_ids = stage_uploads(lake, lake.uploads()).loads
    load_ids += load_pending_dates(lake)
    return lake.logged(load_ids).select("activity", "ref_date", "file_name", "status")
