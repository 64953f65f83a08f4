"""Archiving after a staging run: move staged files to the processed area and leave the rest.

Files on a filesystem are renamed into the processed folder. An upload table is read-only, so its
upload and processed areas are the two partitions of ``upload_areas``, which holds each upload once.

Archiving is driven by the control log. No file is archived before its unit is logged, and if a run
is interrupted after logging, the next run archives its files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, every, isnotnull, lit, when

from firmlake.functions.dates import timestamp_ntz_literal
from firmlake.functions.file_names import is_staging_candidate
from firmlake.operators.documents import UPLOAD_KEYS
from firmlake.operators.skew import salted_join
from firmlake.operators.union import union_all
from firmlake.plans.control.units import UNIT_KEYS, with_staging_unit
from firmlake.plans.staging.ingest import stage_uploads
from firmlake.scratch import materialize_with_metrics
from firmlake.sources.lake import (
    PROCESSED_FOLDER,
    STAGING_STEP,
    UPLOAD_AREAS,
    UPLOAD_FOLDER,
    Lake,
)
from firmlake.sources.loads import TableWrite
from firmlake.sources.uploads import UploadFolder, UploadSource, UploadTable

logger = logging.getLogger(__name__)

ARCHIVE_STEP = "archive"

_UPLOAD_AREAS_SCHEMA = (
    "upload_id bigint, folder string, file_name string, modified_at timestamp_ntz, "
    "content string, location string"
)


def read_upload_areas(lake: Lake) -> DataFrame:
    """Read the upload table rows handled by previous runs, each with its ``location``."""
    return lake.read(UPLOAD_AREAS, _UPLOAD_AREAS_SCHEMA)


def archive_uploads(
    lake: Lake, source: UploadSource, processed_dir: str | None = None
) -> None:
    """Archive the uploads of a source that has just been staged."""
    logged_ids = lake.logged([f"{STAGING_STEP}-*"]).select("upload_id")
    if isinstance(source, UploadTable):
        _archive_notifications(lake, source.notices, logged_ids)
    elif processed_dir := processed_dir or lake.processed_folder():
        moved_count = source.move(
            source.listing.join(logged_ids, "upload_id", "left_semi"), processed_dir
        )
        logger.info("moved %d uploads to %s", moved_count, processed_dir)


def _archive_notifications(
    lake: Lake, notifications: DataFrame, logged_ids: DataFrame
) -> None:
    """Append uploads not yet in ``upload_areas``, writing both partitions in a single pass."""
    upload_id_dfs = [
        notifications.select(
            "upload_id", "modified_at", lit(UPLOAD_FOLDER).alias("seen")
        ),
        logged_ids.select("upload_id", lit(None), lit(PROCESSED_FOLDER)),
        read_upload_areas(lake).select("upload_id", lit(None), lit(None)),
    ]
    is_logged = bool_or(col("seen") == PROCESSED_FOLDER)
    location = (
        when(is_logged, PROCESSED_FOLDER).otherwise(UPLOAD_FOLDER).alias("location")
    )
    new_uploads, metrics = materialize_with_metrics(
        union_all(df.toDF(*upload_id_dfs[0].columns) for df in upload_id_dfs)
        .groupBy("upload_id")
        .agg(
            location,
            F.min("modified_at").alias("at"),
            every(isnotnull("seen")).alias("new"),
        )
        .filter("new AND at IS NOT NULL"),
        oldest=F.min("at").cast("string"),
    )
    if metrics["oldest"]:
        recent = notifications.filter(
            col("modified_at") >= timestamp_ntz_literal(metrics["oldest"])
        )
        files = recent.dropDuplicates(["upload_id"]).join(
            new_uploads.drop("at", "new"), "upload_id"
        )
        lake.load(
            lake.load_id(ARCHIVE_STEP),
            [TableWrite(UPLOAD_AREAS, files, folders_by="location")],
        )


def _list_file_locations(
    lake: Lake, source: UploadSource, processed_dir: str | None
) -> DataFrame:
    """List all files in the upload and processed areas with their current ``location``."""
    if isinstance(source, UploadTable):
        return read_upload_areas(lake).drop("content")
    roots = {
        UPLOAD_FOLDER: source.root,
        PROCESSED_FOLDER: processed_dir or lake.processed_folder(),
    }
    return union_all(
        UploadFolder(lake.spark, root)
        .full_listing()
        .withColumn("location", lit(location))
        for location, root in roots.items()
        if root
    )


def upload_archive(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Stage and archive pending uploads, and report the outcome for every file.

    Returns one row per upload with its ``location`` after the run and its ``outcome``: staged,
    not_listed, bad_name, unreadable, already_loaded or duplicate_unit.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    source = lake.uploads()
    run = stage_uploads(lake, source)
    archive_uploads(lake, source)
    files = with_staging_unit(
        _list_file_locations(lake, source, None).join(
            run.unreadable, UPLOAD_KEYS, "left"
        )
    )
    newly_staged = lake.logged(run.loads).select(
        *UNIT_KEYS, col("upload_id").alias("staged_upload")
    )
    outcome = (
        when(col("staged_upload") == col("upload_id"), "staged")
        .when(~is_staging_candidate(col("folder"), col("file_name")), "not_listed")
        .when(col("activity").isNull(), "bad_name")
        .when(col("read_error").isNotNull(), "unreadable")
        .when(col("staged_upload").isNull(), "already_loaded")
        .otherwise("duplicate_unit")
    )
    return salted_join(files, newly_staged, UNIT_KEYS, "left").select(
        *UPLOAD_KEYS, outcome.alias("outcome"), "location"
    )


def drain_uploads(
    lake: Lake, source: UploadSource, processed_dir: str | None = None
) -> DataFrame:
    """Stage, log and archive a source's files. See ``upload_folder_drain`` for the output."""
    run = stage_uploads(lake, source)
    archive_uploads(lake, source, processed_dir)
    document_counts = (
        lake.provenance().groupBy("file_name").agg(count("*").alias("documents"))
    )
    all_staged = (
        lake.logged([f"{STAGING_STEP}-*"])
        .select(UPLOAD_KEYS)
        .join(document_counts, "file_name")
    )
    newly_staged = lake.logged(run.loads).select(
        *UPLOAD_KEYS, lit(True).alias("staged_now")
    )
    return (
        _list_file_locations(lake, source, processed_dir)
        .join(all_staged, UPLOAD_KEYS, "left")
        .join(newly_staged, UPLOAD_KEYS, "left")
        .join(run.unreadable, UPLOAD_KEYS, "left")
        .fillna({"staged_now": False, "documents": 0})
        .select(
            "folder", "file_name", "location", "staged_now", "documents", "read_error"
        )
    )


def upload_folder_drain(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    upload_dir: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Stage and log each pending file in an upload folder, then move it to the processed folder.

    Unreadable files are left in place for the next run. Returns one row per file in either folder:
    its ``location``, whether this run staged it (``staged_now``), its count of staged
    ``documents``, and any ``read_error``.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    return drain_uploads(lake, lake.uploads(upload_dir), processed_dir)
