"""Repair the date partitions flagged by the warehouse audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from firmlake.feeds import FEEDS, Feed
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.warehouse.audit import DISCREPANCY_COLUMNS, audit_warehouse
from firmlake.plans.warehouse.earlier import import_historical_tables
from firmlake.plans.warehouse.load import WarehouseLoad
from firmlake.plans.warehouse.targets import Target, get_targets
from firmlake.scratch import materialize
from firmlake.sources.folders import collect_distinct_dates, date_filter
from firmlake.sources.lake import Lake

_FEED_DATE_KEY = ["feed", "ref_date"]


def warehouse_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, shards: int = 2
) -> DataFrame:
    """Rebuild date partitions with audit discrepancies in place, and load pending dates.

    Historical tables in the data directory are first imported into the lake. Each affected date is
    then overwritten in all of its feed's tables from the staged documents, including late-arriving
    ones; files in healthy partitions are not touched. Returns the ``action`` (loaded, rebuilt or
    kept) and the row counts before and after, per target, feed and date.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    import_historical_tables(lake)
    feed_date_window = Window.partitionBy(_FEED_DATE_KEY)
    action = (
        when(bool_or(col("status") == "pending").over(feed_date_window), "loaded")
        .when(
            F.sum(sum(map(col, DISCREPANCY_COLUMNS))).over(feed_date_window) > 0,
            "rebuilt",
        )
        .otherwise("kept")
    )
    audit_df = materialize(audit_warehouse(lake).withColumn("action", action))

    def repair_feed(feed: Feed) -> None:
        if dates := collect_distinct_dates(
            audit_df.filter(f"feed = '{feed.name}' AND action != 'kept'")
        ):
            load = WarehouseLoad(
                lake, feed, lake.delivered(feed).filter(date_filter(dates))
            )
            load.commit(replaces=dates)

    def read_target_rows(target: Target) -> DataFrame:
        label_cols = lit(target.name).alias("target"), lit(target.feed.name).alias(
            "feed"
        )
        return target.stored(lake).select(*label_cols, "ref_date")

    parallel_map(spark, repair_feed, FEEDS)
    counts_df = (
        union_all(map(read_target_rows, get_targets(*FEEDS)))
        .groupBy("target", *_FEED_DATE_KEY)
        .count()
    )
    return (
        audit_df.join(counts_df, ["target", *_FEED_DATE_KEY], "left")
        .filter("ref_date IS NOT NULL AND (stored_rows > 0 OR count > 0)")
        .selectExpr(
            "target",
            *_FEED_DATE_KEY,
            "action",
            "stored_rows AS rows_before",
            "count AS rows_after",
        )
        .fillna(0)
    )
