"""Current-state table with the latest row for each company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlake.feeds import COMPANY_FEED, COMPANY_DATA
from firmlake.operators.increments import split_by_time
from firmlake.plans.companies.documents import company_rows, current_of
from firmlake.sources.lake import Lake


def merge_current_companies(lake: Lake, staged: DataFrame) -> DataFrame:
    """Upsert staged company documents, in any order, and return the stored table."""
    changes = company_rows(staged, *COMPANY_DATA.columns)
    table = lake.keyed_table("company_current", changes.schema, current_of)
    table.merge(changes)
    return table.read()


def company_current_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    increments: int = 2,
    since: str | None = None,
) -> DataFrame:
    """Incrementally upsert staged documents into the current-state company table.

    The backlog is split by load time into ``increments`` batches. Late-arriving files never
    overwrite newer data. The table stores all company columns; only the main ones are returned.
    Later runs can pass a UTC load time as ``since``; reprocessing an overlap is idempotent.
    """
    lake = Lake(spark, data_dir, lake_dir)
    for batch in split_by_time(
        lake.staged(COMPANY_FEED), "load_timestamp", increments, since
    ):
        current = merge_current_companies(lake, batch)
    return current.select(
        "duns",
        "staged_id",
        "ref_date",
        "load_timestamp",
        "primary_name",
        "registered_name",
        "sic_id",
        "primary_address_country",
        "postal_code",
    )
