"""Streaming staging and warehouse loads, using the same steps as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.file_names import parse_file_name
from firmlake.operators.union import union_all
from firmlake.parallel import parallel_map
from firmlake.plans.staging.archive import archive_uploads
from firmlake.plans.staging.ingest import stage_uploads
from firmlake.plans.warehouse.load import (
    WarehouseLoad,
    count_loaded_rows,
    warehouse_target_names,
)
from firmlake.plans.warehouse.tables import is_rebuilt
from firmlake.scratch import materialize
from firmlake.sources.lake import STAGING_STEP, Lake
from firmlake.sources.uploads import UploadFolder, UploadSource, UploadTable
from firmlake.streaming.increments import (
    ProcessedRowLog,
    read_document_stream,
    read_upload_stream,
    start,
)

STREAM_STEP = "stream"


def _stage_and_archive(lake: Lake, source: UploadSource) -> None:
    stage_uploads(lake, source)
    archive_uploads(lake, source)


def start_staging(
    lake: Lake, uploads_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stage and archive a stream of upload notifications.

    A path-only stream triggers a scan of the whole upload folder, which also finds files that
    Spark's listing ignores. The control log serves as deduplication state, so duplicate
    notifications, arbitrarily late redeliveries and replayed micro-batches are all skipped.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        has_content = "content" in batch_df.columns
        _stage_and_archive(
            lake, UploadTable(materialize(batch_df)) if has_content else lake.uploads()
        )

    return start(lake, STAGING_STEP, uploads_df, process_batch, trigger_interval)


def stream_staging_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Stage and archive new uploads, and return all files staged so far with document counts.

    Each work unit is staged from its first file, regardless of duplicates, late data or restarts.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    start_staging(lake, read_upload_stream(lake)).awaitTermination()
    if isinstance(source := lake.uploads(), UploadFolder):
        # Empty, hidden and previously unreadable files do not trigger a micro-batch.
        _stage_and_archive(lake, source)
    documents_df = union_all(
        lake.stored_documents(feed).select("file_name") for feed in FEEDS
    )
    return (
        lake.logged([f"{STAGING_STEP}-*"])
        .join(documents_df.groupBy("file_name").count(), "file_name", "left")
        .select(
            "upload_id",
            "file_name",
            parse_file_name(col("file_name"))["feed"].alias("feed"),
            "ref_date",
            zeroifnull("count").alias("documents"),
        )
    )


def start_warehouse_load(
    lake: Lake, feed: Feed, staged_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Load a stream of one feed's staged documents into the warehouse, regardless of date.

    Each micro-batch is one load identified by its batch id, so replays are idempotent. The stream
    is an alternative to batch loads and rebuilds and must not be mixed with them on one lake.
    """
    if lake.loads(feed.name) or is_rebuilt(lake, feed):
        raise RuntimeError(
            f"a stream would repeat the batch loads of {feed.name} in {lake.root}"
        )
    step = f"{STREAM_STEP}-{feed.name}"
    stream_name = f"warehouse-{feed.name}"
    processed_log = ProcessedRowLog(lake, stream_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if lake.load_id(step, batch_id) in lake.loads(step):
            return
        feed_column = {"feed": lit(feed.name)}
        load = WarehouseLoad(
            lake, feed, processed_log.unseen(batch_df.withColumns(feed_column))
        )
        if load.dates:
            writes = [
                *load.parts(),
                processed_log.entries(load.documents.withColumns(feed_column)),
            ]
            lake.load(lake.load_id(step, batch_id), writes, load.units())

    return start(lake, stream_name, staged_df, process_batch, trigger_interval)


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Load newly staged documents from both feeds, and return counts of all rows loaded so far.

    Unlike the batch load, it tracks arrival rather than date, so late files need no backfill.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def load_feed(feed: Feed) -> None:
        start_warehouse_load(
            lake, feed, read_document_stream(lake, feed)
        ).awaitTermination()

    parallel_map(spark, load_feed, FEEDS)
    return count_loaded_rows(lake, None, warehouse_target_names())
