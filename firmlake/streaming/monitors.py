"""Streaming metrics for both feeds, updated as staged documents arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from firmlake.feeds import COMPANY_FEED, FEEDS, FAMILY_TREE_FEED
from firmlake.operators.union import union_all
from firmlake.operators.validation import has_all_paths
from firmlake.scratch import materialize
from firmlake.sources.keyed_table import KeyedTable
from firmlake.sources.lake import WINDOW_COUNTS, Lake
from firmlake.sources.loads import TableWrite
from firmlake.streaming.increments import ProcessedRowLog, read_document_stream, start

WINDOW = "15 minutes"

_RATE_STREAM = "quarantine_rate"
_WINDOW_SCHEMA = (
    "feed string, window_start timestamp_ntz, documents bigint, quarantined bigint"
)
_PAIRING_SCHEMA = (
    "company_name string, ref_date string, blocks_loaded_at timestamp_ntz, "
    "tree_loaded_at timestamp_ntz, status string, completed_at timestamp_ntz"
)


def read_window_counts(lake: Lake) -> DataFrame:
    """Sum the stored micro-batch counts and compute the quarantine rate per feed and window."""
    return (
        lake.read(WINDOW_COUNTS, _WINDOW_SCHEMA)
        .groupBy("feed", "window_start")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("quarantined").alias("quarantined"),
        )
        .withColumn("quarantine_rate", col("quarantined") / col("documents"))
    )


def start_quarantine_rate(
    lake: Lake,
    companies_df: DataFrame,
    trees_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts total and invalid documents per feed and load-time window.

    Each micro-batch appends its counts in a single load keyed by batch ID, so replays are
    idempotent. The query is stateless and needs no watermark, so late rows are never dropped.
    """
    documents_df = union_all(
        staged_df.select(
            lit(feed.name).alias("feed"),
            "staged_id",
            "load_timestamp",
            has_all_paths(staged_df, feed.mandatory).alias("is_valid"),
        )
        for feed, staged_df in [
            (COMPANY_FEED, companies_df),
            (FAMILY_TREE_FEED, trees_df),
        ]
    )
    processed_log = ProcessedRowLog(lake, _RATE_STREAM)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = lake.load_id(_RATE_STREAM, batch_id)
        if load_id in lake.loads(_RATE_STREAM):
            return
        new_df = materialize(processed_log.unseen(batch_df))
        window_start = window("load_timestamp", WINDOW).start.alias("window_start")
        counts_df = new_df.groupBy("feed", window_start).agg(
            count("*").alias("documents"),
            count_if(~col("is_valid")).alias("quarantined"),
        )
        lake.load(
            load_id,
            [
                TableWrite(WINDOW_COUNTS, counts_df, folders_by=None),
                processed_log.entries(new_df),
            ],
        )

    return start(lake, _RATE_STREAM, documents_df, write_batch, trigger_interval)


def stream_quarantine_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return each feed's volume and quarantine rate per 15-minute load-time window.

    Late-arriving rows are always counted in their original window.
    """
    lake = Lake(spark, data_dir, lake_dir)
    streams = [read_document_stream(lake, feed) for feed in FEEDS]
    start_quarantine_rate(lake, *streams).awaitTermination()
    return read_window_counts(lake)


def _pair_feed_arrivals(rows: DataFrame) -> DataFrame:
    blocks_loaded_at = F.min("blocks_loaded_at")
    tree_loaded_at = F.min("tree_loaded_at")
    status = (
        when(tree_loaded_at.isNull(), "blocks_only")
        .when(blocks_loaded_at.isNull(), "tree_only")
        .otherwise("complete")
    )
    return rows.groupBy("company_name", "ref_date").agg(
        blocks_loaded_at.alias("blocks_loaded_at"),
        tree_loaded_at.alias("tree_loaded_at"),
        status.alias("status"),
        when(status == "complete", greatest(blocks_loaded_at, tree_loaded_at)).alias(
            "completed_at"
        ),
    )


def _get_pairing_table(lake: Lake) -> KeyedTable:
    return lake.keyed_table("feed_pairing", _PAIRING_SCHEMA, _pair_feed_arrivals)


def start_feed_pairing(
    lake: Lake,
    companies_df: DataFrame,
    trees_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that records each feed's first arrival time per sender and date.

    Either feed can arrive arbitrarily late, so incomplete deliveries are tracked in the stored
    table. A stream-stream join would never be able to evict its state.
    """

    def select_arrivals(staged_df: DataFrame, alias: str) -> DataFrame:
        return staged_df.select(
            "company_name", "ref_date", col("load_timestamp").alias(alias)
        )

    arrivals_df = select_arrivals(companies_df, "blocks_loaded_at").unionByName(
        select_arrivals(trees_df, "tree_loaded_at"), allowMissingColumns=True
    )
    table = _get_pairing_table(lake)
    return start(
        lake,
        "feed_pairing",
        arrivals_df,
        lambda batch_df, _: table.merge(batch_df),
        trigger_interval,
    )


def stream_feed_pairing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the arrival status and times of both feeds per sender and date.

    ``status`` is complete, blocks_only or tree_only.
    """
    lake = Lake(spark, data_dir, lake_dir)
    streams = [read_document_stream(lake, feed) for feed in FEEDS]
    start_feed_pairing(lake, *streams).awaitTermination()
    return _get_pairing_table(lake).read()
