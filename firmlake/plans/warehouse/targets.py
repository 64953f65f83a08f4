"""Load targets for a feed's documents: its warehouse tables and its quarantine partition.

Each target has one date-partitioned location in the lake, shared by loads, rebuilds and readers.
The quarantine stores documents as JSON strings, so it reads as one table whatever their schemas.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_json, when
from pyspark.sql.types import StructType

from firmlake.feeds import FEEDS, Feed, TableSpec
from firmlake.functions.dates import timestamp_ntz_literal, utc_now
from firmlake.functions.paths import quoted
from firmlake.operators.flatten import flatten
from firmlake.operators.union import union_all
from firmlake.operators.validation import has_all_paths, missing_paths
from firmlake.sources.lake import QUARANTINE, Lake

WAIVERS = "waivers"

_QUARANTINE_SCHEMA = (
    "staged_id bigint, company_name string, file_name string, quarantine_reason string, "
    "missing_fields string, raw_json string, rejected_text string, load_timestamp timestamp_ntz, "
    "quarantined_at timestamp_ntz, ref_date string"
)


def rejection(staged_df: DataFrame, feed: Feed) -> Column:
    """Build a staged row's quarantine record, with the full document, reason and timestamp."""

    def get_column_or_null(name: str) -> Column:
        return col(name) if name in staged_df.columns else lit(None).cast("string")

    reason = concat(lit(f"Missing fields in {feed.label} for date "), "ref_date")
    return struct(
        "staged_id",
        "company_name",
        "file_name",
        reason.alias("quarantine_reason"),
        missing_paths(staged_df, feed.mandatory).alias("missing_fields"),
        coalesce(get_column_or_null("raw_json"), to_json("raw_data")).alias("raw_json"),
        get_column_or_null("rejected_text").alias("rejected_text"),
        "load_timestamp",
        utc_now().alias("quarantined_at"),
    )


def validate_staged_rows(lake: Lake, staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Add an ``is_admitted`` flag to staged rows, and a ``rejection`` record to those that fail.

    A document is admitted to the warehouse if it is valid or covered by a replay waiver, so later
    loads and rebuilds never quarantine a released document again.
    """
    is_admitted = has_all_paths(staged_df, feed.mandatory)
    for waiver in lake.notes(WAIVERS):
        if waiver["feed"] == feed.name:
            within_cutoff = col("load_timestamp") <= timestamp_ntz_literal(
                waiver["staged_through"]
            )
            is_admitted |= within_cutoff & has_all_paths(
                staged_df, set(feed.mandatory) - {waiver["path"]}
            )
    return staged_df.withColumns(
        {
            "is_admitted": is_admitted,
            "rejection": when(~is_admitted, rejection(staged_df, feed)),
        }
    )


def prune_to_target_columns(
    validated_df: DataFrame, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Prune validated rows to the fields the feed's targets need, to materialize once for all."""
    paths = [
        path
        for table in feed.tables
        for path in (*table.columns.values(), table.array_root)
    ]
    used_fields = {feed.key, *(path.partition(".")[0] for path in paths if path)}
    field_names = [
        name
        for name in validated_df.schema["raw_data"].dataType.names
        if name in used_fields
    ]
    pruned_struct = struct(*(quoted("raw_data", name) for name in field_names))
    document = when(col("is_admitted"), pruned_struct).alias("raw_data")
    return validated_df.select(
        "staged_id",
        "load_timestamp",
        "ref_date",
        "is_admitted",
        "rejection",
        document,
        *extra_cols,
    )


@dataclass(frozen=True)
class Target:
    """One of a feed's warehouse tables, or its quarantine partition if ``table`` is None."""

    feed: Feed
    table: TableSpec | None = None

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.table.name if self.table else QUARANTINE

    @property
    def place(self) -> str:
        """The relative path of the table or feed partition that contains the date partitions."""
        return self.name if self.table else f"{QUARANTINE}/feed={self.feed.name}"

    def rows(self, validated_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Build target rows from validated documents, with ``ref_date`` and ``extra_cols`` last."""
        if self.table is None:
            return validated_df.filter(~col("is_admitted")).select(
                "rejection.*", "ref_date", *extra_cols
            )
        trailing_cols = ["ref_date", *extra_cols]
        flat_df = flatten(
            validated_df.filter("is_admitted"),
            self.table,
            ["load_timestamp", *trailing_cols],
        )
        return flat_df.selectExpr(
            "load_timestamp", *map(quoted, self.table.columns), *trailing_cols
        )

    def stored(self, lake: Lake) -> DataFrame:
        """Read the target's rows from the lake, with the ``ref_date`` partition column last."""
        if self.table is None:
            return lake.read_by_date(self.place, StructType.fromDDL(_QUARANTINE_SCHEMA))
        staged_df = lake.staged(self.feed).withColumn("is_admitted", lit(True))
        return lake.read_by_date(self.place, self.rows(staged_df).schema)


def get_targets(*feeds: Feed) -> list[Target]:
    """Return the warehouse and quarantine targets of the given feeds."""
    return [Target(feed, table) for feed in feeds for table in (*feed.tables, None)]


def read_warehouse_table(
    lake: Lake, name: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read a warehouse table, returning only ``load_timestamp`` and the whitelisted columns."""
    targets_by_name = {
        target.name: target for target in get_targets(*feeds) if target.table
    }
    return targets_by_name[name].stored(lake).drop("ref_date")


def read_quarantine(lake: Lake) -> DataFrame:
    """Read the quarantined documents of both feeds, labeled with a ``feed`` column."""
    return union_all(
        Target(feed).stored(lake).select(lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    )
