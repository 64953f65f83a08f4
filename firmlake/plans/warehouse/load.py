"""Incremental loads of staged documents into the warehouse tables and the quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when, xxhash64
from pyspark.sql.types import StructType

from firmlake.feeds import (
    COMPANY_FEED,
    COMPANY_DATA,
    FAMILY_MEMBERS,
    FAMILY_TREES,
    FEEDS,
    INDUSTRY_CODES,
    STOCK_EXCHANGES,
    FAMILY_TREE_FEED,
    Feed,
)
from firmlake.functions.hashing import set_digest
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.control.units import get_loaded_dates, warehouse_activity
from firmlake.plans.warehouse.targets import (
    prune_to_target_columns,
    validate_staged_rows,
    get_targets,
)
from firmlake.scratch import materialize_with_metrics
from firmlake.sources.folders import (
    collect_distinct_dates,
    rebalance_by_date,
    date_filter,
)
from firmlake.sources.lake import QUARANTINE, Lake
from firmlake.sources.loads import CONTROL_LOG, Dates, TableWrite
from firmlake.sources.rules import resolve_feeds


class WarehouseLoad:
    """A batch of staged documents, prepared for all of a feed's tables in a single scan.

    The scan validates the documents, prunes unused columns, rebalances by date and collects the
    distinct ``dates``. Each table is then written from that result without another shuffle. With
    ``shards``, each table's writer already repartitions by date, so the scan skips the rebalance.
    """

    def __init__(self, lake: Lake, feed: Feed, staged: DataFrame) -> None:
        self.lake, self.feed = lake, feed
        documents = prune_to_target_columns(
            validate_staged_rows(lake, staged, feed), feed
        )
        self.documents, metrics = materialize_with_metrics(
            rebalance_by_date(documents) if lake.shards is None else documents,
            dates=collect_set("ref_date"),
            digest=set_digest(
                xxhash64(lit(repr(feed))), "staged_id", "load_timestamp", "is_admitted"
            ),
        )
        self.dates: list[str] = list(metrics["dates"])
        self._digest: str | None = metrics["digest"]

    def parts(self, replaces: Dates = ()) -> list[TableWrite]:
        """Return the writes for each of the feed's tables and for the quarantine."""
        targets = get_targets(self.feed)
        return [
            TableWrite(target.place, target.rows(self.documents), replaces)
            for target in targets
        ]

    def units(self) -> DataFrame:
        """Return one control log entry per date, with its document count and load watermark."""
        return self.documents.groupBy("ref_date").agg(
            lit(self.feed.label).alias("file_name"),
            warehouse_activity(self.feed).alias("activity"),
            F.max("load_timestamp").alias("loaded_through"),
            count("*").alias("documents"),
        )

    def commit(self, replaces: Dates = ()) -> list[str]:
        """Write the tables, then log the dates. Return ``[load_id]``, or ``[]`` for a no-op."""
        if not self.dates and not replaces:
            return []
        load_id = self.lake.load_id(self.feed.name)
        self.lake.load(load_id, self.parts(replaces), self.units(), self._digest)
        return [load_id]


def load_pending_dates(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> list[str]:
    """Load every date not marked as loaded in the control log, with one load per feed.

    Overwrites any rows that rebuilds or replays have written for those dates.
    """
    control_log = lake.control_log()

    def load_feed(feed: Feed) -> list[str]:
        loaded_dates = collect_distinct_dates(get_loaded_dates(control_log, feed))
        load = WarehouseLoad(
            lake, feed, lake.staged(feed).filter(~date_filter(loaded_dates))
        )
        return load.commit(replaces=load.dates)

    return [
        load_id
        for load_ids in parallel_map(lake.spark, load_feed, feeds)
        for load_id in load_ids
    ]


def warehouse_target_names(feeds: Sequence[Feed] = FEEDS) -> list[str]:
    """Return the distinct names of the warehouse target tables for these feeds."""
    return list(dict.fromkeys(target.name for target in get_targets(*feeds)))


def count_loaded_rows(
    lake: Lake, load_ids: Sequence[str] | None, targets: Sequence[str]
) -> DataFrame:
    """Count rows per target and date in the files written by ``load_ids`` (all loads if None)."""

    def read_row_dates(target: str) -> DataFrame:
        if target == CONTROL_LOG:
            rows = lake.logged(load_ids)
        else:
            rows = lake.read_by_date(
                target, StructType().add("ref_date", "string"), load_ids
            )
        return rows.select(lit(target).alias("target"), "ref_date")

    written_rows = union_all(parallel_map(lake.spark, read_row_dates, targets))
    return written_rows.groupBy("target", "ref_date").agg(count("*").alias("row_count"))


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    rule_set: str | None = None,
) -> DataFrame:
    """Load both feeds' pending dates, or resume a load interrupted between table writes.

    Returns the lake's total row counts per table and date, and the log entry counts for its loads.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    feeds = resolve_feeds(lake, rule_set)
    load_pending_dates(lake, feeds)
    log_counts = count_loaded_rows(
        lake, [f"{feed.name}-*" for feed in feeds], [CONTROL_LOG]
    )
    return count_loaded_rows(lake, None, warehouse_target_names(feeds)).union(
        log_counts
    )


def _load_and_report(
    lake: Lake, feed: Feed, count_aliases: Mapping[str, str]
) -> DataFrame:
    """Load one feed's pending dates and pivot the row counts into one column per table."""

    def sum_target_rows(target: str) -> Column:
        return F.sum(when(col("target") == target, col("row_count")).otherwise(0))

    load_ids = load_pending_dates(lake, [feed])
    staged_counts = lake.logged(load_ids).select(
        lit(feed.staging_table), "ref_date", "documents"
    )
    aliases = {
        feed.staging_table: "documents",
        QUARANTINE: "quarantined",
        **count_aliases,
    }
    return (
        count_loaded_rows(lake, load_ids, warehouse_target_names([feed]))
        .union(staged_counts)
        .groupBy("ref_date")
        .agg(*[sum_target_rows(target).alias(name) for target, name in aliases.items()])
    )


def warehouse_load_data_blocks(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Load the company feed's pending dates and return the row counts written per date.

    Valid documents go to the company, industry code and stock exchange tables; invalid ones are
    quarantined. Dates are logged after all tables are written, and a rerun loads nothing.
    """
    count_aliases = {
        COMPANY_DATA.name: "company_rows",
        INDUSTRY_CODES.name: "industry_rows",
        STOCK_EXCHANGES.name: "stock_rows",
    }
    return _load_and_report(
        Lake(spark, data_dir, lake_dir, shards), COMPANY_FEED, count_aliases
    )


def warehouse_load_family_tree(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Load the family tree feed's pending dates and return the row counts written per date.

    Valid documents go to the tree and member tables; invalid ones are quarantined. Dates are logged
    after all tables are written, and a rerun loads nothing.
    """
    count_aliases = {FAMILY_TREES.name: "tree_rows", FAMILY_MEMBERS.name: "member_rows"}
    return _load_and_report(
        Lake(spark, data_dir, lake_dir, shards), FAMILY_TREE_FEED, count_aliases
    )
