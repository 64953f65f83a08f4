"""Helpers for reading lake tables as streams and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.dates import timestamp_ntz_literal
from firmlake.scratch import materialize_with_metrics, temporary_steps
from firmlake.sources import folders
from firmlake.sources.lake import STREAMED, UPLOAD_TABLE, Lake, staging_schema
from firmlake.sources.loads import TableWrite
from firmlake.sources.uploads import UploadTable

INCREMENT_BYTES_SETTING = "spark.firmlake.incrementBytes"
DEFAULT_INCREMENT_BYTES = 64 << 30

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_ROW_SCHEMA = "feed string, staged_id bigint, load_timestamp timestamp_ntz"
_ROW_KEY = ["feed", "staged_id", "load_timestamp"]


def read_upload_stream(lake: Lake) -> DataFrame:
    """Stream notifications from the ``upload_files`` table, or new file paths from a folder."""
    source = lake.uploads()
    if isinstance(source, UploadTable):
        return _read_table_stream(lake, UPLOAD_TABLE, source.notices.schema)
    files_df = _reader(lake, _FILE_SCHEMA).load(
        source.root, "binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path")


def read_document_stream(lake: Lake, feed: Feed) -> DataFrame:
    """Stream a feed's staged documents from both the input table and the lake-managed table.

    Rows removed by a repair or restart are not emitted. Retained rows are emitted again from their
    new files, so streams that need exactly-once processing use a ``ProcessedRowLog``.
    """
    schema = staging_schema(feed)
    folder = lake.table_folder(feed.staging_table)
    input_df = _read_table_stream(lake, feed.staging_table, schema).filter(
        lake.still_counts(feed)
    )
    folders.create(lake.spark, folder)
    lake_df = _reader(lake, schema).option("ignoreMissingFiles", True).parquet(folder)
    return input_df.unionByName(
        lake_df.withColumn("ref_date", folders.partition_date())
    )


class ProcessedRowLog:
    """A log of the staged rows a stream has processed, keyed by feed, staged_id and load_timestamp."""

    def __init__(self, lake: Lake, stream: str) -> None:
        self.lake = lake
        self.table = f"{STREAMED}/{stream}"

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the unprocessed rows. No filtering is needed until staging has been rewritten."""
        if not any(map(self.lake.is_rewritten, FEEDS)):
            return batch_df
        batch_df, metrics = materialize_with_metrics(
            batch_df, oldest=F.min("load_timestamp").cast("string")
        )
        processed_df = self.lake.read(self.table, _ROW_SCHEMA)
        recent_df = processed_df.filter(
            col("load_timestamp") >= timestamp_ntz_literal(metrics["oldest"])
        )
        return batch_df.dropDuplicates(_ROW_KEY).join(recent_df, _ROW_KEY, "left_anti")

    def entries(self, df: DataFrame) -> TableWrite:
        """Build the write that marks rows as processed, to commit in the same load as the rows."""
        return TableWrite(self.table, df.select(_ROW_KEY), folders_by=None)


def _read_table_stream(lake: Lake, table: str, schema: StructType) -> DataFrame:
    path = f"{lake.data_dir}/{table}.parquet"
    if not folders.find_paths(lake.spark, path, "*"):
        # A streaming source only accepts a single file or a missing path as a glob pattern.
        path = folders.pattern(lake.data_dir, f"{table}[.]parquet")
    return _reader(lake, schema).parquet(path)


def _reader(lake: Lake, schema: StructType | str) -> DataStreamReader:
    """Build a stream reader that caps the micro-batch size and does not skip old files."""
    max_bytes = lake.spark.conf.get(
        INCREMENT_BYTES_SETTING, str(DEFAULT_INCREMENT_BYTES)
    )
    reader = lake.spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch id.

    The query stops once it has caught up, unless ``trigger_interval`` is set, e.g. to "5 minutes".
    The last micro-batch is replayed after a failure, so ``process_batch`` must be idempotent. Any
    intermediate tables it writes are cleaned up after each micro-batch.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(lake.spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_and_clean_up)
        .option("checkpointLocation", lake.progress_folder(name))
        .trigger(**trigger)
        .start()
    )
