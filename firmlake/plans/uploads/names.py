"""Audit the names of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firmlake.feeds import FEEDS
from firmlake.functions.dates import parse_compact_date
from firmlake.functions.file_names import (
    EXPECTED_NAME_PARTS,
    SUFFIX,
    parse_file_name,
    count_name_parts,
)
from firmlake.sources.lake import Lake


def upload_name_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse each upload's file name as staging does, and flag files it would skip or misroute.

    ``problem`` is the first match among not_json, too_few_pieces, unknown_feed, bad_date and
    extra_pieces, or null if none applies.
    """
    file_name = col("file_name")
    problem = (
        when(~file_name.endswith(SUFFIX), "not_json")
        .when(count_name_parts(file_name) < EXPECTED_NAME_PARTS, "too_few_pieces")
        .when(~col("file_type").isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(parse_compact_date(col("ref_date")).isNull(), "bad_date")
        .when(count_name_parts(file_name) > EXPECTED_NAME_PARTS, "extra_pieces")
    )
    listing = Lake(spark, data_dir, lake_dir).uploads().full_listing()
    uploads = listing.select("upload_id", "file_name").distinct()
    return uploads.withColumns(parse_file_name(file_name)).withColumn(
        "problem", problem
    )
