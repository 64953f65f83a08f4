"""Select and deduplicate staged company documents.

Only valid documents are considered. The latest ``ref_date`` takes precedence, so late-arriving
files never override newer data. Ties are broken by latest load time, then highest ``staged_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from firmlake.feeds import COMPANY_FEED, COMPANY_DATA, STOCK_EXCHANGES
from firmlake.functions.paths import zip_paths
from firmlake.operators.flatten import flatten
from firmlake.operators.latest import last_per_key
from firmlake.operators.validation import filter_valid_documents

RECENCY_COLUMNS = ["ref_date", "load_timestamp", "staged_id"]
ATTRIBUTE_COLUMNS = [name for name in COMPANY_DATA.columns if name != "duns"]


def company_rows(staged: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Flatten each valid document into its recency columns, ``duns`` and the given ``columns``.

    ``derived`` adds columns computed from the staged row.
    """
    documents = filter_valid_documents(staged, COMPANY_FEED).withColumns(derived)
    return flatten(
        documents,
        COMPANY_DATA.only("duns", *columns),
        keep=[*RECENCY_COLUMNS, *derived],
    )


def current_of(rows: DataFrame) -> DataFrame:
    """Return the latest row for each company."""
    return last_per_key(rows, ["duns"], RECENCY_COLUMNS)


def get_current_companies(
    staged: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return each company's latest row from ``company_rows``, without the recency columns."""
    return current_of(company_rows(staged, *columns, **derived)).drop(*RECENCY_COLUMNS)


def get_daily_companies(
    staged: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return the latest row from ``company_rows`` for each company and date.

    With at most one row per company and date, per-company window partitions stay small regardless
    of the number of documents.
    """
    return last_per_key(
        company_rows(staged, *columns, **derived), ["duns", "ref_date"], RECENCY_COLUMNS
    )


def extract_stock_listings() -> Column:
    """Return a document's listings as an array of (stock_name, country, exchange_name) structs."""
    return zip_paths(STOCK_EXCHANGES.element_paths)
