"""Replace previously loaded deliveries with corrected files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, regexp_replace

from firmlake.feeds import FEEDS, Feed
from firmlake.operators.documents import UPLOAD_KEYS
from firmlake.operators.latest import last_per_key
from firmlake.operators.skew import can_broadcast
from firmlake.operators.union import union_all, union_merge_schemas
from firmlake.operators.validation import has_all_paths
from firmlake.parallel import parallel_map
from firmlake.plans.control.units import (
    STAGING_PREFIX,
    UNIT_KEYS,
    get_loaded_dates,
    staging_activity,
)
from firmlake.plans.staging.ingest import build_staging_rows
from firmlake.plans.uploads.redeliveries import check_redeliveries
from firmlake.plans.warehouse.earlier import import_historical_tables
from firmlake.plans.warehouse.load import WarehouseLoad
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources.folders import (
    collect_distinct_dates,
    rebalance_by_date,
    date_filter,
)
from firmlake.sources.lake import Lake, archive_table_name
from firmlake.sources.loads import TableWrite

CORRECTION_PREFIX = "ODSCorrect_"

_IS_USABLE = "outcome = 'already_loaded' AND documents > 0 AND corrupt_documents = 0"


def _with_staging_activity(staged: DataFrame) -> DataFrame:
    return staged.withColumn("activity", staging_activity(col("file_name")))


def _commit_corrections(
    lake: Lake,
    feed: Feed,
    corrections: DataFrame,
    new_rows: DataFrame,
    loaded_dates: list[str],
) -> None:
    """Atomically update staging, its archive, the warehouse partitions and the control log."""
    dates = collect_distinct_dates(corrections)
    if not dates:
        return
    units = corrections.select(UNIT_KEYS)

    def exclude_corrected_units(staged: DataFrame) -> DataFrame:
        return (
            _with_staging_activity(staged)
            .join(units, UNIT_KEYS, "left_anti")
            .select(staged.columns)
        )

    rewrite = lake.rewrite(feed, dates, carry=not can_broadcast(units))
    writes = [
        rewrite.keeping(exclude_corrected_units(rewrite.rows)),
        TableWrite(feed.staging_table, new_rows),
    ]
    if lake.has_loaded(archive_table_name(feed)):
        archived = lake.stored_documents(feed, table=archive_table_name(feed)).filter(
            date_filter(dates)
        )
        writes.append(
            TableWrite(
                archive_table_name(feed),
                exclude_corrected_units(archived),
                replaces=dates,
            )
        )

    rebuild_dates = set(dates) & set(loaded_dates)
    documents = union_merge_schemas(
        exclude_corrected_units(lake.delivered(feed)), new_rows
    )
    warehouse_load = WarehouseLoad(
        lake, feed, documents.filter(date_filter(rebuild_dates))
    )
    activity = regexp_replace("activity", rf"\A{STAGING_PREFIX}", CORRECTION_PREFIX)
    log_entries = corrections.select(
        activity.alias("activity"), "ref_date", *UPLOAD_KEYS
    )
    lake.load(
        lake.load_id(feed.name),
        [*writes, *warehouse_load.parts(replaces=rebuild_dates)],
        log_entries.unionByName(warehouse_load.units(), allowMissingColumns=True),
        notes=rewrite.note,
    )


def correction_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Replace loaded deliveries with their corrected files in staging and the warehouse.

    For each logged unit, selects the latest pending upload that is non-empty and has no corrupt
    documents. It is a correction if ``upload_redelivery_check`` classifies it as changed. Its
    documents then replace all the unit's staged rows, and its date is rebuilt if the warehouse had
    loaded it. Returns one row per correction, with counts of removed, added and invalid added rows.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    source = lake.uploads()
    redeliveries, contents = check_redeliveries(lake, source)
    latest_uploads = last_per_key(
        redeliveries.filter(_IS_USABLE), UNIT_KEYS, source.arrival_order
    )
    corrections, metrics = materialize_with_metrics(
        latest_uploads.filter("verdict = 'changed'"), files=count("*")
    )
    if metrics["files"]:
        import_historical_tables(lake)
    control_log = lake.control_log()

    def apply_corrections(feed: Feed) -> DataFrame:
        feed_corrections = corrections.filter(col("feed") == feed.name)
        files = rebalance_by_date(
            contents.join(
                feed_corrections.select(*UPLOAD_KEYS, "ref_date"), UPLOAD_KEYS
            )
        )
        new_rows = materialize(build_staging_rows(files, feed))
        loaded_dates = collect_distinct_dates(get_loaded_dates(control_log, feed))
        row_counts = new_rows.groupBy("file_name").agg(
            count("*").alias("added_rows"),
            count_if(~has_all_paths(new_rows, feed.mandatory)).alias("invalid_rows"),
        )
        report = materialize(
            feed_corrections.join(row_counts, "file_name")
            .withColumnRenamed("staged_rows", "removed_rows")
            .withColumn("date_rebuilt", date_filter(loaded_dates))
        )
        _commit_corrections(lake, feed, report, new_rows, loaded_dates)
        return report

    return union_all(parallel_map(spark, apply_corrections, FEEDS)).select(
        *UPLOAD_KEYS,
        "feed",
        "ref_date",
        "removed_rows",
        "added_rows",
        "invalid_rows",
        "date_rebuilt",
    )
