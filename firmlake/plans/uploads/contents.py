"""Inspect the documents in uploaded files across all folders, ignoring duplicate notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.functions.json_values import (
    array_length,
    as_integer,
    as_text,
    is_object,
    get_json_value,
)
from firmlake.operators.documents import split_documents
from firmlake.sources.lake import Lake


def count_documents(files: DataFrame) -> DataFrame:
    """Count the total, corrupt, company and family tree documents in each file.

    Groups by every column of ``files`` except ``content``. Files with no documents are omitted.
    """
    document = col("document")

    def count_with_key(key: str) -> Column:
        return count(get_json_value(document, key).try_cast("string"))

    return (
        split_documents(files)
        .groupBy(files.drop("content").columns)
        .agg(
            count("*").alias("documents"),
            count_if(~is_object(document)).alias("corrupt_documents"),
            count_with_key(COMPANY_FEED.key).alias("company_documents"),
            count_with_key(FAMILY_TREE_FEED.key).alias("tree_documents"),
        )
    )


def upload_folder_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count documents per file in all upload folders. A corrupt file affects only its own row."""
    uploads = Lake(spark, data_dir, lake_dir).uploads().read_once()
    return count_documents(
        uploads.select("upload_id", "folder", "file_name", "content")
    )


def upload_typed_read(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read uploaded company documents with strict types. A type mismatch nulls only that field.

    Returns one row per well-formed object, with ``doc_no`` as its position in the file. String
    columns accept strings and integers, and numeric columns accept integers and digit strings.
    Other values become null. Rows from duplicate notifications are deduplicated after projection
    to avoid shuffling file contents.
    """
    uploads = Lake(spark, data_dir, lake_dir).uploads().read()
    files = uploads.filter(col("file_name").contains(COMPANY_FEED.name))
    document = col("document")
    column_specs = {
        "duns": (as_text, "duns"),
        "primary_name": (as_text, "primaryName"),
        "country": (as_text, "primaryAddress.addressCountry.name"),
        "postal_code": (as_text, "primaryAddress.postalCode"),
        "business_dnb_code": (as_integer, "businessEntityType.dnbCode"),
        "first_priority": (as_integer, "industryCodes[0].priority"),
        "industry_codes": (array_length, "industryCodes"),
        "listings": (array_length, "stockExchanges"),
    }
    columns = [
        convert(get_json_value(document, path)).alias(name)
        for name, (convert, path) in column_specs.items()
    ]
    return (
        split_documents(files.select("upload_id", "content"))
        .filter(is_object(document))
        .select("upload_id", "doc_no", *columns)
        .distinct()
    )
