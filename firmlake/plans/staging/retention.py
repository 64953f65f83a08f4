"""Staging retention: archive staged documents that routine jobs no longer need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from firmlake.feeds import COMPANY_FEED, FEEDS, Feed
from firmlake.functions.dates import parse_compact_date
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.companies.documents import company_rows, current_of
from firmlake.plans.control.units import with_load_state
from firmlake.plans.families.trees import filter_current_trees, get_tree_pages
from firmlake.scratch import materialize, materialize_with_metrics, temporary_steps
from firmlake.sources.folders import rebalance_by_date
from firmlake.sources.lake import Lake, archive_table_name
from firmlake.sources.loads import TableWrite

RETENTION_STEP = "retention"

_RETENTION_STATUSES = ("kept_recent", "kept_unloaded", "kept_current", "archived")


def _get_current_staged_ids(staged: DataFrame, feed: Feed) -> DataFrame:
    if feed.name == COMPANY_FEED.name:
        return current_of(company_rows(staged)).select("staged_id")
    return filter_current_trees(get_tree_pages(staged).drop("members")).select(
        "staged_id"
    )


def _classify_retention(lake: Lake, feed: Feed, cutoff: str) -> DataFrame:
    """Return each staged row's ID, date and retention status (``fate``)."""
    staged = lake.staged(feed)
    date = col("ref_date")
    current_ids = _get_current_staged_ids(staged, feed).withColumn(
        "is_current", lit(True)
    )
    load_times = staged.select("staged_id", date, "load_timestamp")
    status = (
        when((date >= cutoff) | parse_compact_date(date).isNull(), "kept_recent")
        .when(~col("is_loaded"), "kept_unloaded")
        .when(col("is_current"), "kept_current")
        .otherwise("archived")
    )
    return (
        with_load_state(load_times, lake.control_log(), feed)
        .join(current_ids, "staged_id", "left")
        .select("staged_id", date, status.alias("fate"))
    )


def _split_by_archive_keys(
    df: DataFrame, archive_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ID and date match ``archive_keys`` and the remaining rows.

    Both outputs share one materialized join, so documents are shuffled only once. A shuffle hash
    join is used because a sort-merge join would sort the documents and spill them to disk.
    """
    join_keys = ["staged_id", "ref_date"]
    archive_flags = (
        archive_keys.select(join_keys).distinct().withColumn("leaves", lit(True))
    )
    flagged = materialize(
        df.join(archive_flags.hint("shuffle_hash"), join_keys, "left")
    )
    archived = flagged.filter("leaves")
    retained = flagged.filter("leaves IS NULL")
    return archived.drop("leaves"), retained.drop("leaves")


def staging_retention(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    cutoff: str = "20260125",
) -> DataFrame:
    """Move staged documents dated before ``cutoff`` (yyyyMMdd) to the staging archive.

    Documents are retained if the warehouse has not loaded them, or if they are a company's current
    document or part of a family's current tree. Warehouse rebuilds and audits still read the
    archive. Returns counts of retained rows by reason and of ``archived`` rows, per feed and date.
    """
    if not (len(cutoff) == len("yyyyMMdd") and cutoff.isascii() and cutoff.isdigit()):
        raise ValueError(f"the cutoff {cutoff!r} is not of the form yyyyMMdd")
    lake = Lake(spark, data_dir, lake_dir, shards)
    is_archived = col("fate") == "archived"

    def apply_retention(feed: Feed) -> DataFrame:
        classified, metrics = materialize_with_metrics(
            _classify_retention(lake, feed, cutoff),
            dates=collect_set(when(is_archived, col("ref_date"))),
        )
        if metrics["dates"]:
            rewrite = lake.rewrite(feed, metrics["dates"])
            with temporary_steps(spark):
                archived, retained = _split_by_archive_keys(
                    rewrite.rows, classified.filter(is_archived)
                )
                writes = [
                    TableWrite(archive_table_name(feed), rebalance_by_date(archived)),
                    rewrite.keeping(retained),
                ]
                lake.load(
                    lake.load_id(f"{RETENTION_STEP}-{feed.name}"),
                    writes,
                    notes=rewrite.note,
                )
        counts = [
            count_if(col("fate") == status).alias(status)
            for status in _RETENTION_STATUSES
        ]
        return classified.groupBy(lit(feed.name).alias("feed"), "ref_date").agg(*counts)

    return union_all(parallel_map(spark, apply_retention, FEEDS))
