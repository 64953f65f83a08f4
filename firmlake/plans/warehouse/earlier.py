"""Historical warehouse and quarantine tables in the data directory that predate this lake.

``prior_X`` holds the historical rows of ``dw_X`` with their ``ref_date``. ``prior_quarantine``
holds documents from both feeds with their feed, provenance, quarantine reason and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from firmlake.feeds import FEEDS
from firmlake.plans.warehouse.targets import Target, rejection, get_targets
from firmlake.sources.folders import rebalance_by_date, date_filter
from firmlake.sources.lake import Lake
from firmlake.sources.loads import ALL_DATES, TableWrite

HISTORY_IMPORT_STEP = "earlier"


def historical_table_name(target: Target) -> str:
    """Return the name of the input table that holds a target's historical rows."""
    return f"prior_{target.name.removeprefix('dw_')}"


def read_target_with_history(lake: Lake, target: Target) -> DataFrame:
    """Union a target's stored rows with any historical rows that are not yet imported."""
    history = _read_historical_rows(lake, target)
    return (
        target.stored(lake)
        if history is None
        else target.stored(lake).unionByName(history)
    )


def import_historical_tables(lake: Lake) -> None:
    """Import historical rows into the lake once, so their date partitions can be overwritten."""
    histories = [
        (target, _read_historical_rows(lake, target)) for target in get_targets(*FEEDS)
    ]
    writes = [
        TableWrite(target.place, rebalance_by_date(rows))
        for target, rows in histories
        if rows is not None
    ]
    if writes:
        lake.load(lake.load_id(HISTORY_IMPORT_STEP), writes)


def _read_historical_rows(lake: Lake, target: Target) -> DataFrame | None:
    """Read historical rows not yet imported, excluding dates the lake has since overwritten."""
    if not lake.has_given(historical_table_name(target)) or lake.loads(
        HISTORY_IMPORT_STEP
    ):
        return None
    replaced_dates = lake.replaced_dates(target.place)
    if replaced_dates == ALL_DATES:
        return None
    rows = lake.given(historical_table_name(target)).filter(
        ~date_filter(replaced_dates)
    )
    if target.table:
        return rows.select("load_timestamp", *target.table.columns, "ref_date")
    rows = rows.filter(col("feed") == target.feed.name)
    quarantine_record = (
        rejection(rows, target.feed)
        .withField("quarantine_reason", col("quarantine_reason"))
        .withField("quarantined_at", col("load_timestamp"))
    )
    rows_with_null_id = rows.withColumn("staged_id", lit(None).cast("long"))
    return rows_with_null_id.select(quarantine_record.alias("held"), "ref_date").select(
        "held.*", "ref_date"
    )
