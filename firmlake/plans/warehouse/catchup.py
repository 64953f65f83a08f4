"""Load late-arriving documents, staged after their date was marked as loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from firmlake.feeds import Feed
from firmlake.operators.flatten import row_count
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.control.units import get_loaded_dates
from firmlake.plans.warehouse.load import WarehouseLoad
from firmlake.plans.warehouse.tables import is_rebuilt
from firmlake.plans.warehouse.targets import validate_staged_rows
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources.folders import date_filter
from firmlake.sources.lake import Lake
from firmlake.sources.rules import resolve_feeds


def find_late_documents(
    staged: DataFrame, watermarks: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the rows staged after their date's load watermark, and the affected dates.

    Only the affected dates are read in full.
    """
    stale_dates, metrics = materialize_with_metrics(
        staged.groupBy("ref_date")
        .agg(F.max("load_timestamp").alias("staged_through"))
        .join(watermarks, "ref_date")
        .filter(col("staged_through") > col("loaded_through"))
        .select("ref_date", "loaded_through"),
        dates=collect_set("ref_date"),
    )
    candidates = staged.filter(date_filter(metrics["dates"])).join(
        stale_dates, "ref_date"
    )
    late_rows = candidates.filter("load_timestamp > loaded_through").drop(
        "loaded_through"
    )
    return late_rows, metrics["dates"]


def _count_per_file(late_rows: DataFrame, feed: Feed) -> DataFrame:
    is_valid = col("is_admitted")
    child_row_count = sum(
        row_count(late_rows, table) for table in feed.tables if table.array_root
    )
    return late_rows.groupBy(lit(feed.name).alias("feed"), "ref_date", "file_name").agg(
        count_if(~is_valid).alias("quarantined"),
        count_if(is_valid).alias("parent_rows"),
        F.sum(when(is_valid, child_row_count).otherwise(0)).alias("child_rows"),
    )


def late_file_catchup(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    rule_set: str | None = None,
) -> DataFrame:
    """Load the documents that were staged after their date was loaded.

    The regular load processes each date once, so they would otherwise never reach the warehouse.
    The catch-up is logged, so a rerun loads nothing. Returns one row per feed, date and late file,
    with counts of quarantined documents and of rows added to the parent and child tables.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    control_log = lake.control_log()

    def catch_up_feed(feed: Feed) -> DataFrame:
        staged = lake.delivered(feed)
        late_rows, dates = find_late_documents(
            staged, get_loaded_dates(control_log, feed)
        )
        late_rows = materialize(late_rows)
        if is_rebuilt(lake, feed):
            # A rebuilt table may already contain the late rows, so overwrite their date partitions.
            WarehouseLoad(lake, feed, staged.filter(date_filter(dates))).commit(
                replaces=dates
            )
        else:
            WarehouseLoad(lake, feed, late_rows).commit()
        return _count_per_file(validate_staged_rows(lake, late_rows, feed), feed)

    return union_all(parallel_map(spark, catch_up_feed, resolve_feeds(lake, rule_set)))
