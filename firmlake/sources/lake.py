"""Data lake access: read-only input tables and an output folder for everything jobs write.

Jobs maintain three kinds of tables: *loaded* tables are updated by transactional loads, *published*
tables are fully rebuilt, and *keyed* tables are updated by merges. Files are never modified or
deleted; replaced files are retained, and new rows become visible once they are fully written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, to_json
from pyspark.sql.types import StringType, StructType

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.json_values import cast_to_schema, parse_document
from firmlake.operators.union import cast_by_name, union_all, union_merge_schemas
from firmlake.parallel import parallel_map
from firmlake.scratch import new_folder_path
from firmlake.sources import folders
from firmlake.sources.keyed_table import KeyedTable
from firmlake.sources.loads import (
    ALL_DATES,
    CONTROL_LOG,
    Dates,
    LoadedTables,
    TableWrite,
)
from firmlake.sources.uploads import (
    MAX_FILE_BYTES,
    UploadFolder,
    UploadSource,
    UploadTable,
)

logger = logging.getLogger(__name__)

UPLOAD_FOLDER = "uploads"
PROCESSED_FOLDER = "processed"
UPLOAD_TABLE = "upload_files"

QUARANTINE = "quarantine"
UPLOAD_AREAS = "upload_areas"
STAGING_ARCHIVE = "staging_archive"
STREAMED = "streamed"
WINDOW_COUNTS = "window_counts"
RESERVED_NAMES = (
    UPLOAD_FOLDER,
    PROCESSED_FOLDER,
    CONTROL_LOG,
    QUARANTINE,
    UPLOAD_AREAS,
    STAGING_ARCHIVE,
    STREAMED,
    WINDOW_COUNTS,
    *(feed.staging_table for feed in FEEDS),
)

STAGING_STEP = "staging"
MAX_FILE_BYTES_SETTING = "spark.firmlake.maxUploadBytes"
MAX_DELTAS_SETTING = "spark.firmlake.maxDeltas"
DEFAULT_MAX_DELTAS = 20


def staging_schema(feed: Feed) -> StructType:
    """Return a feed's staging schema. Input tables may omit doc_key, raw_json and rejected_text."""
    return (
        StructType()
        .add("staged_id", "long")
        .add("company_name", "string")
        .add("file_name", "string")
        .add("raw_data", feed.schema)
        .add("load_timestamp", "timestamp_ntz")
        .add("doc_key", "string")
        .add("raw_json", "string")
        .add("rejected_text", "string")
        .add("ref_date", "string")
    )


def conform_to_staging_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Conform externally staged rows to ``staging_schema``.

    Documents with a different schema are cast to the feed's; ``raw_json`` keeps all their fields.
    """
    actual_schema = df.schema["raw_data"].dataType
    document = cast_by_name(col("raw_data"), actual_schema, feed.schema)
    derived = {
        "doc_key": document[feed.key],
        "raw_json": lit(None) if actual_schema == feed.schema else to_json("raw_data"),
        "rejected_text": lit(None),
    }
    missing = {
        name: derived[name].cast("string") for name in derived if name not in df.columns
    }
    return df.withColumns(missing | {"raw_data": document}).select(
        staging_schema(feed).names
    )


def archive_table_name(feed: Feed) -> str:
    """Return the name of a feed's partition in the long-term staging archive table."""
    return f"{STAGING_ARCHIVE}/feed={feed.name}"


@dataclass(frozen=True)
class StagingRewrite:
    """A feed's staged ``rows`` to rewrite, and the metadata (``note``) to store with that load.

    ``carried`` holds the input table's rows for other dates. They are copied unchanged, so they
    bypass the joins that a job uses to select the rows to retain.
    """

    feed: Feed
    dates: Dates
    rows: DataFrame
    note: dict[str, list[str]]
    carried: DataFrame | None = None

    def keeping(self, df: DataFrame) -> TableWrite:
        """Build the staging overwrite that retains only ``df`` and any ``carried`` rows."""
        retained_df = df.select(self.rows.columns)
        if self.carried is not None:
            retained_df = retained_df.unionByName(self.carried)
        return TableWrite(
            self.feed.staging_table,
            folders.rebalance_by_date(retained_df),
            self.dates,
            label="kept",
        )


class Lake(LoadedTables):
    """The input tables in ``data_dir`` combined with the tables written to ``lake_dir``.

    Omitting ``lake_dir`` starts a trial run in a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None = None,
        shards: int | None = None,
    ) -> None:
        if not folders.find_paths(spark, data_dir):
            raise FileNotFoundError(f"no data folder at {data_dir}")
        super().__init__(spark, lake_dir or new_folder_path(spark, "lake"), shards)
        self.data_dir = data_dir
        self.is_trial = not lake_dir
        self._given_schemas: dict[str, StructType] = {}

    def folder_setting(self, name: str) -> str | None:
        """Return the configured folder. Trial runs honor only uploads and ignore output folders."""
        return (
            None
            if self.is_trial and name != UPLOAD_FOLDER
            else super().folder_setting(name)
        )

    def has_given(self, name: str) -> bool:
        """Return whether an input table exists. A new lake has no staging tables or control log."""
        return bool(folders.find_paths(self.spark, self.data_dir, f"{name}.parquet"))

    def given(self, name: str) -> DataFrame:
        """Read an input table from the data folder, merging the schemas of its files.

        ``ref_date`` is read as a string even when it is a partition column.
        """
        path = f"{self.data_dir}/{name}.parquet"
        if name not in self._given_schemas:
            schema = self.spark.read.parquet(path, mergeSchema=True).schema
            if "ref_date" in schema.names:
                schema["ref_date"].dataType = StringType()
            self._given_schemas[name] = schema
        return self.spark.read.schema(self._given_schemas[name]).parquet(path)

    def uploads(self, folder: str | None = None) -> UploadSource:
        """Resolve the upload source.

        Precedence: ``folder``, the configured folder, the ``upload_files`` table, then ``uploads``.
        """
        folder = folder or self.folder_setting(UPLOAD_FOLDER)
        if not folder and self.has_given(UPLOAD_TABLE):
            return UploadTable(self.given(UPLOAD_TABLE))
        folder = folder or f"{self.data_dir}/{UPLOAD_FOLDER}"
        if not folders.find_paths(self.spark, folder):
            logger.warning("there is no upload folder at %s", folder)
        max_bytes = int(
            self.spark.conf.get(MAX_FILE_BYTES_SETTING, str(MAX_FILE_BYTES))
        )
        return UploadFolder(self.spark, folder, max_bytes)

    def processed_folder(self) -> str | None:
        """Return the destination for logged upload files, or None as trial runs move no files."""
        if self.is_trial:
            return None
        return (
            self.folder_setting(PROCESSED_FOLDER) or f"{self.root}/{PROCESSED_FOLDER}"
        )

    def staged(self, feed: Feed) -> DataFrame:
        """Return a feed's staged documents with all declared fields, even those no batch had."""
        input_df = self._given_staging(feed)
        if input_df is None:
            return self.stored_documents(feed)
        schema_matches = input_df.schema["raw_data"].dataType == feed.schema
        if schema_matches and not self.has_loaded(feed.staging_table):
            return input_df
        return union_merge_schemas(self.stored_documents(feed), input_df)

    def delivered(self, feed: Feed) -> DataFrame:
        """Return the staged and archived documents, which form the warehouse's full input."""
        if not self.has_loaded(archive_table_name(feed)):
            return self.staged(feed)
        archived_df = self.stored_documents(feed, table=archive_table_name(feed))
        return union_merge_schemas(self.staged(feed), archived_df)

    def stored_documents(
        self,
        feed: Feed,
        load_ids: Sequence[str] | None = None,
        table: str | None = None,
    ) -> DataFrame:
        """Read documents from the lake-managed staging table, optionally filtered by load id.

        The JSON is reparsed only if the feed's rules reference fields outside the stored schema.
        """
        df = self.read_by_date(
            table or feed.staging_table, staging_schema(feed), load_ids
        )
        if feed.ruled_schema == feed.schema or not self.has_loaded(feed.staging_table):
            return df
        json_text = coalesce("raw_json", to_json("raw_data"))
        return df.withColumn(
            "raw_data", cast_to_schema(parse_document(json_text), feed.ruled_schema)
        )

    def rewrite(self, feed: Feed, dates: Dates, carry: bool = True) -> StagingRewrite:
        """Prepare a rewrite of a feed's staging partitions for ``dates``.

        Input tables are read-only, so all their rows are migrated into the lake once. The metadata
        lists the migrated files, which later reads skip. Input rows with a null date are left for
        the job to filter. With ``carry=False`` all input rows are, which saves a scan if the job
        can filter them without a shuffle.
        """
        df = self.read_by_date(feed.staging_table, staging_schema(feed))
        if dates != ALL_DATES:
            df = df.filter(folders.date_filter(dates))
        input_files, passthrough_df = set(), None
        if (input_df := self._given_staging(feed)) is not None:
            input_files = _relative_file_paths(input_df, feed) - self._taken_along(feed)
            input_df = conform_to_staging_schema(input_df, feed)
            if carry and dates != ALL_DATES:
                in_scope = folders.date_filter(dates) | isnull("ref_date")
                input_df, passthrough_df = input_df.filter(in_scope), input_df.filter(
                    ~in_scope
                )
            df = df.unionByName(input_df)
        return StagingRewrite(
            feed,
            dates,
            df,
            {_rewrites_topic(feed): sorted(input_files)},
            passthrough_df,
        )

    def is_rewritten(self, feed: Feed) -> bool:
        """Return whether a rewrite may have moved any of a feed's staged rows to new files."""
        return bool(self.notes(_rewrites_topic(feed)))

    def still_counts(self, feed: Feed) -> Column:
        """Return a predicate for input staging rows whose file no rewrite has migrated."""
        relative_path = substring_index(
            "_metadata.file_path", f"/{feed.staging_table}.parquet", -1
        )
        return ~relative_path.isin(sorted(self._taken_along(feed)))

    def _taken_along(self, feed: Feed) -> set[str]:
        return {path for paths in self.notes(_rewrites_topic(feed)) for path in paths}

    def _given_staging(self, feed: Feed) -> DataFrame | None:
        """Return the rows of unmigrated input staging files, or None if there are no such files."""
        if not self.has_given(feed.staging_table):
            return None
        input_df = self.given(feed.staging_table)
        migrated = self._taken_along(feed)
        if not migrated:
            return input_df
        return (
            None
            if _relative_file_paths(input_df, feed) <= migrated
            else input_df.filter(self.still_counts(feed))
        )

    def across_feeds(
        self,
        transform: Callable[[DataFrame, Feed], DataFrame],
        feeds: Sequence[Feed] = FEEDS,
    ) -> DataFrame:
        """Transform each feed's staged rows to one schema and union them with a ``feed`` column."""

        def transform_feed(feed: Feed) -> DataFrame:
            return transform(self.staged(feed), feed).select(
                lit(feed.name).alias("feed"), "*"
            )

        return union_all(parallel_map(self.spark, transform_feed, feeds))

    def provenance(self) -> DataFrame:
        """Return the company, source file, load time and date of each feed's staged documents."""
        columns = ["company_name", "file_name", "load_timestamp", "ref_date"]
        return self.across_feeds(lambda df, _: df.select(columns))

    def control_log(self) -> DataFrame:
        """Return the full control log: the input table's entries plus those of all loads."""
        if not self.has_given(CONTROL_LOG):
            return self.logged()
        return self.given(CONTROL_LOG).unionByName(
            self.logged(), allowMissingColumns=True
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table's new version, in at most ``shards`` files, and read it back."""
        version_path = folders.next_version_path(
            self.spark, self._versions_folder(name)
        )
        folders.build_writer(df, self.shards).parquet(version_path)
        logger.info("published %s", version_path)
        return self.spark.read.schema(df.schema).parquet(version_path)

    def published(self, name: str) -> DataFrame:
        """Read the latest complete version of a published table."""
        versions = folders.list_versions(self.spark, self._versions_folder(name))
        if not versions:
            raise FileNotFoundError(f"{name} has not been published in {self.root}")
        return self.spark.read.parquet(versions[-1])

    def _versions_folder(self, name: str) -> str:
        return self.folder_setting(name) or f"{self.root}/published/{name}"

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        """Return a table that is updated by merges."""
        max_deltas = int(
            self.spark.conf.get(MAX_DELTAS_SETTING, str(DEFAULT_MAX_DELTAS))
        )
        return KeyedTable(
            self.spark, f"{self.root}/merged/{name}", schema, combine, max_deltas
        )

    def progress_folder(self, stream: str) -> str:
        """Return a stream's checkpoint location, which is part of the lake's state like a table."""
        return f"{self.root}/streams/{stream}"


def _rewrites_topic(feed: Feed) -> str:
    return f"rewritten_{feed.name}"


def _relative_file_paths(input_df: DataFrame, feed: Feed) -> set[str]:
    """Return file paths relative to the input table's root, so they stay valid if it is moved."""
    return {
        path.rpartition(f"/{feed.staging_table}.parquet")[2]
        for path in input_df.inputFiles()
    }
