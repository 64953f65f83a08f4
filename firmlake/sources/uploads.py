"""Upload sources: a folder of files, or a table of upload notifications with their content.

Both expose the columns upload_id, folder, file_name, modified_at and content. Staging selects files
from the metadata-only ``listing``, then calls ``fetch`` to read only the selected files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    lag,
    lit,
    nullif,
    pmod,
    timestamp_micros,
    xxhash64,
)

from firmlake.functions.dates import to_utc_ntz, timestamp_ntz_literal
from firmlake.functions.file_names import parse_file_name
from firmlake.operators.documents import UPLOAD_KEYS
from firmlake.operators.skew import (
    KeySkewStats,
    measure_key_skew,
    get_shuffle_partitions,
)
from firmlake.operators.union import union_all
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources import folders
from firmlake.tasks import files

MAX_FILE_BYTES = 512 << 20
MAX_BROADCAST_IDS = 2_000_000

_NOTIFICATION_COLUMNS = ["upload_id", "folder", "file_name", "modified_at"]
_ENTRY_SCHEMA = (
    "folder string, file_name string, microseconds long, size long, is_folder boolean"
)
_MIN_FILES_PER_SLICE = 50


def _split_skewed_dates(selected_df: DataFrame) -> tuple[KeySkewStats, Column]:
    """Salt skewed dates to balance tasks while keeping each task's output partitions few."""
    skew_stats = measure_key_skew(selected_df, ["ref_date"], _MIN_FILES_PER_SLICE)
    return skew_stats, pmod(xxhash64("upload_id"), skew_stats.slice_count(["ref_date"]))


def _estimate_task_count(df: DataFrame) -> int:
    """Return a task count. Listings are far smaller than the files, so Spark would use too few."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )


@dataclass
class UploadTable:
    """A table of upload notifications. Redelivered notifications are exact duplicate rows."""

    notices: DataFrame
    arrival_order = ("modified_at", "upload_id")

    @property
    def listing(self) -> DataFrame:
        """The notifications without their content."""
        return self.notices.select(_NOTIFICATION_COLUMNS)

    def full_listing(self) -> DataFrame:
        """Return ``listing``, which already includes subfolders for a table source."""
        return self.listing

    def read(self) -> DataFrame:
        """Return all notifications, including duplicates."""
        return self.notices

    def read_once(self) -> DataFrame:
        """Deduplicate uploads by id, shuffling content only for the duplicated ids."""
        counts_df = self.notices.groupBy("upload_id").count()
        duplicate_ids_df = materialize(
            counts_df.filter("count > 1").select("upload_id")
        )
        deduped_df = self.notices.join(
            duplicate_ids_df, "upload_id", "left_semi"
        ).dropDuplicates(["upload_id"])
        return self.notices.join(
            duplicate_ids_df, "upload_id", "left_anti"
        ).unionByName(deduped_df)

    def fetch(self, selected_df: DataFrame, oldest: str) -> DataFrame:
        """Return the selected uploads with content, deduplicated and partitioned by ``ref_date``.

        Selection, deduplication and partitioning share a single shuffle of the content.
        The scan skips notifications before ``oldest``, the earliest selected timestamp.
        """
        skew_stats, salt = _split_skewed_dates(selected_df)
        notifications_df = self.notices.filter(
            col("modified_at") >= timestamp_ntz_literal(oldest)
        )
        if skew_stats.rows <= MAX_BROADCAST_IDS:
            notifications_df = notifications_df.join(
                broadcast(selected_df.select("upload_id")), "upload_id", "semi"
            )
        # Each selected upload gets a marker row without content, sorted just before its notifications.
        upload_window = Window.partitionBy("ref_date", "slice", "upload_id").orderBy(
            "is_notice"
        )
        return (
            notifications_df.select(
                *_NOTIFICATION_COLUMNS, "content", lit(True).alias("is_notice")
            )
            .union(selected_df.select(*_NOTIFICATION_COLUMNS, lit(None), lit(False)))
            .withColumn("ref_date", parse_file_name(col("file_name"))["ref_date"])
            .withColumn("slice", salt)
            .repartition("ref_date", "slice")
            .withColumn(
                "is_wanted", col("is_notice") & ~lag("is_notice").over(upload_window)
            )
            .filter("is_wanted")
            .select(
                *_NOTIFICATION_COLUMNS,
                "content",
                lit(None).cast("string").alias("read_error"),
            )
        )


@dataclass
class UploadFolder:
    """A folder of files listed, read and moved by Spark tasks, including hidden and empty files.

    Files are read whole and parsed later. A file that is unreadable or larger than ``max_bytes``
    gets a ``read_error`` instead of content and does not affect other files.
    """

    spark: SparkSession
    root: str
    max_bytes: int = MAX_FILE_BYTES
    reader: files.Reader = files.read_whole
    arrival_order = ("modified_at", "file_name")

    def __post_init__(self) -> None:
        self.root = folders.qualify_path(self.spark, self.root)

    @property
    def listing(self) -> DataFrame:
        """The top-level files with their ``size``, cached on first access."""
        return self._top_level.filter("NOT is_folder").drop("is_folder")

    def full_listing(self) -> DataFrame:
        """List files recursively, scanning the folders at each level in parallel."""
        levels = [self._top_level]
        subfolder_count = self._top_level.filter("is_folder").count()
        while subfolder_count:
            path = concat_ws("/", nullif("folder", lit("")), "file_name").alias(
                "folder"
            )
            parents = levels[-1].filter("is_folder").select(path)
            entries_df = self._entries(
                parents.repartition(min(subfolder_count, _estimate_task_count(parents)))
            )
            entries_df, metrics = materialize_with_metrics(
                entries_df, folders=count_if("is_folder")
            )
            levels.append(entries_df)
            subfolder_count = metrics["folders"]
        return union_all(levels).filter("NOT is_folder").drop("is_folder")

    def read(self) -> DataFrame:
        """Read all files under ``root`` recursively."""
        listing_df = self.full_listing()
        return self._with_content(
            listing_df.repartition(_estimate_task_count(listing_df), "upload_id")
        )

    read_once = read

    def fetch(self, selected_df: DataFrame, oldest: str) -> DataFrame:
        """Read the selected files, partitioned by ``ref_date``. Only their metadata is shuffled."""
        _, salt = _split_skewed_dates(selected_df)
        return self._with_content(
            selected_df.repartition(_estimate_task_count(selected_df), "ref_date", salt)
        )

    def move(self, selected_df: DataFrame, target: str) -> int:
        """Move selected top-level files to ``target`` on the same file system; return the count."""
        target = folders.qualify_path(self.spark, target)
        keys_df = selected_df.select(UPLOAD_KEYS).repartition(
            _estimate_task_count(selected_df), "upload_id"
        )
        move_files = partial(files.move_files, root=self.root, target=target)
        return (
            keys_df.mapInArrow(move_files, "moved long").agg(F.sum("moved")).first()[0]
            or 0
        )

    @cached_property
    def _top_level(self) -> DataFrame:
        return materialize(self._entries(self.spark.sql("SELECT '' AS folder")))

    def _entries(self, parents: DataFrame) -> DataFrame:
        return parents.mapInArrow(
            partial(files.list_folders, root=self.root), _ENTRY_SCHEMA
        ).select(
            xxhash64("folder", "file_name", "microseconds").alias("upload_id"),
            "folder",
            "file_name",
            to_utc_ntz(timestamp_micros("microseconds")).alias("modified_at"),
            "size",
            "is_folder",
        )

    def _with_content(self, names: DataFrame) -> DataFrame:
        names = names.select(*_NOTIFICATION_COLUMNS, "size")
        schema = (
            names.schema.toNullable()
            .add("content", "string")
            .add("read_error", "string")
        )
        read_files = partial(
            files.read_files, root=self.root, read=self.reader, max_bytes=self.max_bytes
        )
        return names.mapInArrow(read_files, schema).drop("size")


UploadSource = UploadTable | UploadFolder
