"""Check redeliveries: uploads that staging skips because they repeat a sender, file type and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    every,
    expr,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.json_values import parse_document
from firmlake.operators.documents import UPLOAD_KEYS
from firmlake.operators.latest import first_per_key
from firmlake.operators.skew import salted_join
from firmlake.operators.union import union_all
from firmlake.plans.control.units import (
    UNIT_KEYS,
    staging_activity,
    filter_successful_staging_entries,
    with_staging_unit,
)
from firmlake.plans.staging.ingest import build_staging_rows
from firmlake.scratch import materialize, materialize_with_metrics
from firmlake.sources.folders import date_filter
from firmlake.sources.lake import Lake, conform_to_staging_schema
from firmlake.sources.uploads import UploadSource


def _summarize_documents(documents: DataFrame, *keys: str) -> DataFrame:
    """Compute counts and checksums of staged rows, independent of row order and JSON formatting.

    ``declared`` hashes the declared fields. ``whole`` hashes all fields, and is null if any row's
    raw text is missing.
    """
    declared_json = coalesce(to_json("raw_data"), lit("{}"))
    full_json = coalesce(to_json(parse_document(col("raw_json"))), "rejected_text")
    has_text = col("raw_json").isNotNull() | col("rejected_text").isNotNull()
    return documents.groupBy(*keys).agg(
        count("*").alias("documents"),
        count_if(col("raw_data").isNull()).alias("corrupt_documents"),
        F.sum(xxhash64(declared_json).cast("decimal(28)")).alias("declared"),
        when(every(has_text), F.sum(xxhash64(full_json).cast("decimal(28)"))).alias(
            "whole"
        ),
    )


def _find_redelivered_uploads(lake: Lake, source: UploadSource) -> DataFrame:
    """Return the uploads whose staging unit is already logged or has multiple uploads.

    ``first_upload_id`` is set only for units that are not yet logged.
    """
    uploads = materialize(
        with_staging_unit(source.listing.distinct()).dropna(subset="activity")
    )
    log_entries = filter_successful_staging_entries(lake.control_log()).select(
        UNIT_KEYS
    )
    is_logged = count("*") > count("upload_id")
    first_upload_id = when(
        ~is_logged, min_by("upload_id", struct(*source.arrival_order))
    )
    redelivered_units = (
        uploads.unionByName(log_entries, allowMissingColumns=True)
        .groupBy(UNIT_KEYS)
        .agg(first_upload_id.alias("first_upload_id"), count("*").alias("sightings"))
        .filter("sightings > 1")
    )
    return salted_join(uploads, redelivered_units.drop("sightings"), UNIT_KEYS)


def check_redeliveries(lake: Lake, source: UploadSource) -> tuple[DataFrame, DataFrame]:
    """Return the ``upload_redelivery_check`` rows and the upload contents fetched to compute them.

    The rows also include the unit keys and all listing columns. For a unit that is already loaded,
    ``staged_rows`` is the row count across all its loads.
    """
    redelivered, metrics = materialize_with_metrics(
        _find_redelivered_uploads(lake, source),
        oldest=F.min("modified_at").cast("string"),
        dates=collect_set("ref_date"),
    )
    contents = materialize(
        source.fetch(redelivered, metrics["oldest"]).filter("read_error IS NULL")
    )
    summaries = union_all(
        _summarize_documents(
            build_staging_rows(contents, feed, "upload_id"), "upload_id"
        )
        for feed in FEEDS
    )
    content_hashes = contents.select("upload_id", sha2("content", 256).alias("text"))
    files = materialize(
        redelivered.join(content_hashes, "upload_id")
        .join(summaries, "upload_id", "left")
        .fillna({"documents": 0, "corrupt_documents": 0})
    )

    def summarize_first_loads(feed: Feed) -> DataFrame:
        staged = conform_to_staging_schema(lake.delivered(feed), feed).filter(
            date_filter(metrics["dates"])
        )
        staged = staged.withColumn("activity", staging_activity(col("file_name")))
        loads = _summarize_documents(staged, *UNIT_KEYS, "load_timestamp").withColumn(
            "feed", lit(feed.name)
        )
        # Match the ordering of first_per_key so that both windows share one sort.
        unit_window = Window.partitionBy(UNIT_KEYS).orderBy("load_timestamp")
        unbounded_window = unit_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        loads = loads.withColumn(
            "staged_rows", F.sum("documents").over(unbounded_window)
        )
        return first_per_key(loads, UNIT_KEYS, ["load_timestamp"])

    join_keys = ["feed", *UNIT_KEYS, "outcome"]
    outcome = when(isnull("first_upload_id"), "already_loaded").otherwise(
        "duplicate_unit"
    )
    baselines = (
        files.filter("upload_id = first_upload_id")
        .unionByName(
            union_all(map(summarize_first_loads, FEEDS)), allowMissingColumns=True
        )
        .withColumn("outcome", outcome)
        .withColumn("first", struct("documents", "text", "declared", "whole"))
        .select(*join_keys, "first", "staged_rows")
    )
    verdict = (
        when(expr("text = first.text"), "identical")
        .when(
            expr("NOT declared <=> first.declared OR whole != first.whole"), "changed"
        )
        .otherwise("same_documents")
    )
    skipped = files.filter("NOT upload_id <=> first_upload_id").withColumn(
        "outcome", outcome
    )
    classified = salted_join(skipped, baselines, join_keys, "left").select(
        *redelivered.columns,
        "outcome",
        "documents",
        "corrupt_documents",
        zeroifnull("first.documents").alias("first_documents"),
        zeroifnull("staged_rows").alias("staged_rows"),
        verdict.alias("verdict"),
    )
    return classified, contents


def upload_redelivery_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Distinguish duplicate deliveries from corrections that staging would silently skip.

    Returns one row per skipped upload, compared with a baseline. If ``outcome`` is already_loaded,
    the baseline is the unit's first staged load; if duplicate_unit, its earliest pending upload.
    ``verdict`` is identical if the content matches that upload exactly, same_documents if only
    formatting and order differ, and changed otherwise. If staging retains only the declared fields,
    only those are compared.
    """
    lake = Lake(spark, data_dir, lake_dir)
    redeliveries, _ = check_redeliveries(lake, lake.uploads())
    return redeliveries.select(
        *UPLOAD_KEYS,
        "documents",
        "first_upload_id",
        "first_documents",
        "verdict",
        "outcome",
        "corrupt_documents",
    )
