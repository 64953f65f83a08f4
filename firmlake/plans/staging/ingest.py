"""Ingest uploads into staging once per sender, file type and date, with document provenance."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    lit,
    struct,
    when,
)

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.dates import utc_now
from firmlake.functions.hashing import generate_row_id, set_digest
from firmlake.functions.json_values import (
    cast_to_schema,
    as_text,
    is_object,
    get_json_value,
)
from firmlake.operators.documents import UPLOAD_KEYS, split_documents
from firmlake.operators.latest import first_per_key
from firmlake.operators.skew import can_broadcast
from firmlake.operators.union import union_all
from firmlake.plans.control.units import (
    UNIT_KEYS,
    filter_successful_staging_entries,
    with_staging_unit,
)
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources.folders import (
    list_date_partitions,
    collect_distinct_dates,
    list_file_stats,
    date_filter,
)
from firmlake.sources.lake import STAGING_STEP, Lake, StagingRewrite
from firmlake.sources.loads import TableWrite
from firmlake.sources.uploads import UploadSource

logger = logging.getLogger(__name__)

MIGRATION_STEP = "takeover"

_STAGED_FILE_KEY = ["feed", "ref_date", "file_name"]


@dataclass
class StagingRun:
    """Result of a staging run: the IDs of its ``loads`` and any ``unreadable`` files."""

    loads: list[str]
    unreadable: DataFrame


def select_files_to_stage(
    listing: DataFrame, control_log: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest listed upload for each unit that has not been staged yet.

    The control log is pruned to the dates of these uploads, so small runs stay cheap as it grows.
    """
    candidates = (
        with_staging_unit(listing)
        .select(*UNIT_KEYS, *listing.columns)
        .dropna(subset=UNIT_KEYS)
    )
    completed = filter_successful_staging_entries(
        control_log.filter(date_filter(collect_distinct_dates(candidates)))
    )
    # Log entries have a null arrival time, so they sort before every upload of the same unit.
    combined = candidates.unionByName(
        completed.select(UNIT_KEYS), allowMissingColumns=True
    )
    return first_per_key(combined, UNIT_KEYS, order_by).dropna(subset="upload_id")


def build_staging_rows(files: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Build one staging row per document from the files whose names match the feed.

    ``raw_data`` holds the declared fields as a typed struct so downstream jobs can prune columns.
    No data is lost: ``raw_json`` holds the full object, including unknown fields, and
    ``rejected_text`` holds any input that is malformed or not a JSON object.
    """
    document = col("document")
    return split_documents(
        with_staging_unit(files).filter(col("feed") == feed.name)
    ).select(
        generate_row_id(col("file_name"), col("doc_no")).alias("staged_id"),
        "company_name",
        "file_name",
        cast_to_schema(document, feed.schema).alias("raw_data"),
        utc_now().alias("load_timestamp"),
        as_text(get_json_value(document, feed.key)).alias("doc_key"),
        when(is_object(document), col("text")).alias("raw_json"),
        when(~is_object(document), coalesce("text", lit("null"))).alias(
            "rejected_text"
        ),
        "ref_date",
        *extra_columns,
    )


def stage_uploads(
    lake: Lake,
    source: UploadSource,
    replace_leftovers: bool = False,
    staged_files: DataFrame | None = None,
) -> StagingRun:
    """Stage the uploads of pending units and record them in the control log.

    Files are selected by name alone, and only selected files are read, once each. An unreadable
    file is reported and skipped, and the next upload of its unit is tried instead. With
    ``replace_leftovers``, and always after a migration, the same commit deletes any previously
    staged rows of the selected files. Pass a materialized ``staged_files`` (feed, ref_date,
    file_name) to avoid scanning staging for those rows.
    """
    replace_leftovers = replace_leftovers or bool(lake.loads(MIGRATION_STEP))
    pending = source.listing
    run = StagingRun(
        [], pending.select(*UPLOAD_KEYS, lit("").alias("read_error")).limit(0)
    )
    while True:
        selected, selection_metrics = materialize_with_metrics(
            select_files_to_stage(pending, lake.control_log(), source.arrival_order),
            files=count("*"),
            oldest=F.min("modified_at").cast("string"),
        )
        if not selection_metrics["files"]:
            return run
        fetched, read_metrics = materialize_with_metrics(
            source.fetch(selected, selection_metrics["oldest"]),
            failures=count("read_error"),
            example=F.min(concat("file_name", lit(": "), "read_error")),
            digest=set_digest(*UPLOAD_KEYS, "modified_at", isnull("read_error")),
        )
        if read_metrics["failures"] < selection_metrics["files"]:
            files = fetched.filter("read_error IS NULL")
            run.loads.append(
                _stage(
                    lake, files, read_metrics["digest"], replace_leftovers, staged_files
                )
            )
        if not read_metrics["failures"]:
            return run
        logger.warning(
            "%(failures)d uploads cannot be read and stay behind; %(example)s",
            read_metrics,
        )
        failed = fetched.dropna(subset="read_error").select(run.unreadable.columns)
        run.unreadable = run.unreadable.union(failed)
        pending = pending.join(failed, UPLOAD_KEYS, "left_anti")


def _find_already_staged_files(
    lake: Lake, files: DataFrame, staged_files: DataFrame | None
) -> list[tuple[Feed, list[str], DataFrame]]:
    """Return (feed, dates, file names) for each feed that already has rows from ``files``."""
    if staged_files is None:
        staged_files = lake.provenance().select(_STAGED_FILE_KEY).distinct()
    already_staged, metrics = materialize_with_metrics(
        staged_files.select(_STAGED_FILE_KEY).join(files, "file_name", "left_semi"),
        dates=collect_set(struct("feed", "ref_date")),
    )
    return [
        (
            feed,
            dates,
            already_staged.filter(col("feed") == feed.name).select("file_name"),
        )
        for feed in FEEDS
        if (
            dates := sorted(
                date for feed_name, date in metrics["dates"] if feed_name == feed.name
            )
        )
    ]


def _digest_with_staging(digest: str, lake: Lake, rewrite: StagingRewrite) -> str:
    """Combine the upload digest with the metadata of the staging files that a rewrite reads.

    The retained rows depend on both, so an interrupted attempt resumes only if neither has changed.
    """
    table = rewrite.feed.staging_table
    file_stats = list_file_stats(lake.spark, lake.data_dir, f"{table}.parquet")
    for date, folder in list_date_partitions(
        lake.spark, lake.table_folder(table)
    ).items():
        if date in rewrite.dates:
            file_stats += list_file_stats(lake.spark, folder)
    return hashlib.sha256(
        repr((digest, rewrite.dates, rewrite.note, file_stats)).encode()
    ).hexdigest()


def _stage(
    lake: Lake,
    files: DataFrame,
    digest: str,
    replace_leftovers: bool,
    staged_files: DataFrame | None,
) -> str:
    writes = [
        TableWrite(feed.staging_table, build_staging_rows(files, feed))
        for feed in FEEDS
    ]
    notes = {}
    for feed, dates, file_names in (
        _find_already_staged_files(lake, files, staged_files)
        if replace_leftovers
        else ()
    ):
        rewrite = lake.rewrite(feed, dates, carry=not can_broadcast(file_names))
        writes.append(
            rewrite.keeping(rewrite.rows.join(file_names, "file_name", "left_anti"))
        )
        notes = notes | rewrite.note
        digest = _digest_with_staging(digest, lake, rewrite)
    load_id = lake.load_id(STAGING_STEP)
    lake.load(
        load_id,
        writes,
        with_staging_unit(files).select(*UNIT_KEYS, *UPLOAD_KEYS),
        digest,
        notes,
    )
    return load_id


def staging_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Stage pending uploads, once per sender, file type and date.

    A bad file does not block the others, and reruns are idempotent. Returns one row per new
    document with its feed, date, sender and file. ``doc_key`` is the DUNS number of its company or
    family, and ``raw_data`` is its JSON text, or null if it is malformed or not an object.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    load_ids = stage_uploads(lake, lake.uploads()).loads
    return union_all(
        lake.stored_documents(feed, load_ids).select(
            lit(feed.name).alias("feed"),
            "ref_date",
            "company_name",
            "file_name",
            "doc_key",
            col("raw_json").alias("raw_data"),
        )
        for feed in FEEDS
    )


def staging_restart(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Stage pending uploads, recovering from runs that appended files but never logged them.

    Rows left by those runs are replaced when their file is restaged. Returns the kept, replaced,
    added and final row counts per feed and date.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)

    def count_rows_per_file(is_final: bool) -> DataFrame:
        final_flag = lit(is_final).alias("is_final")
        return lake.provenance().groupBy(*_STAGED_FILE_KEY, final_flag).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    initial_counts = materialize(count_rows_per_file(is_final=False))
    load_ids = stage_uploads(
        lake, lake.uploads(), replace_leftovers=True, staged_files=initial_counts
    ).loads
    is_final = col("is_final")
    is_restaged = col("upload_id").isNotNull()
    return (
        initial_counts.unionByName(count_rows_per_file(is_final=True))
        .join(lake.logged(load_ids).select(UPLOAD_KEYS), "file_name", "left")
        .groupBy("feed", "ref_date")
        .agg(
            count_rows_where(~is_final & ~is_restaged).alias("kept"),
            count_rows_where(~is_final & is_restaged).alias("replaced"),
            count_rows_where(is_final & is_restaged).alias("added"),
            count_rows_where(is_final).alias("final_rows"),
        )
    )
