"""Parsing of upload file names. The expected format is ``{company}_{feed}_{yyyyMMdd}.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_size, concat_ws, get, lit, replace, split, when

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED

SUFFIX = ".json"
EXPECTED_NAME_PARTS = 4


def count_name_parts(file_name: Column) -> Column:
    """Count the underscore-separated parts of a file name, including empty ones."""
    return array_size(split(file_name, "_"))


def infer_feed(text: Column) -> Column:
    """Return the company feed name if the text contains it, otherwise the family tree feed name."""
    return when(text.contains(COMPANY_FEED.name), COMPANY_FEED.name).otherwise(
        FAMILY_TREE_FEED.name
    )


def parse_file_name(file_name: Column) -> dict[str, Column]:
    """Extract company, file type, unvalidated date and feed; all null if parts are missing."""
    parts = split(file_name, "_")
    file_type = concat_ws("_", get(parts, 1), get(parts, 2))
    fields = {
        "company_name": get(parts, 0),
        "file_type": file_type,
        "ref_date": replace(get(parts, 3), lit(SUFFIX)),
        "feed": infer_feed(file_type),
    }
    has_all_parts = count_name_parts(file_name) >= EXPECTED_NAME_PARTS
    return {name: when(has_all_parts, value) for name, value in fields.items()}


def is_staging_candidate(folder: Column, file_name: Column) -> Column:
    """Check whether a file is eligible for staging: a JSON file in the upload folder's root."""
    return (folder == "") & file_name.endswith(SUFFIX)
