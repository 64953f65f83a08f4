"""Selection and deduplication of family-tree documents and member entries.

A *snapshot* consists of all valid documents for one family and date, since large families are
paginated. A family's *current tree* is its latest snapshot. A snapshot's *members* are its distinct
non-null DUNS numbers; when a member has duplicate entries, the last one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_prepend, coalesce, col, lit, posexplode

from firmlake.feeds import FAMILY_MEMBERS, FAMILY_TREE_FEED
from firmlake.functions.paths import zip_paths
from firmlake.operators.latest import filter_to_max_per_key, last_per_key
from firmlake.operators.validation import filter_valid_documents

ENTRY_ORDER = ["staged_id", "member_no"]
MEMBER_FIELDS = FAMILY_MEMBERS.plus(
    parent_duns="familyTreeMembers.corporateLinkage.parent.duns"
)


def get_tree_pages(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid document, with ``members`` projected to ``duns`` and ``columns``."""
    paths = MEMBER_FIELDS.only("duns", *columns).element_paths
    return filter_valid_documents(staged_df, FAMILY_TREE_FEED).select(
        col("raw_data.globalUltimateDuns").alias("global_duns"),
        "ref_date",
        "staged_id",
        zip_paths(paths).alias("members"),
    )


def filter_current_trees(df: DataFrame) -> DataFrame:
    """Filter pages or entries to each family's latest snapshot."""
    return filter_to_max_per_key(df, ["global_duns"], "ref_date", spread_by="staged_id")


def entries(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per member entry with a DUNS, indexed from 1 by ``member_no``.

    Each page also produces a *header* row with ``member_no`` 0 and a null ``duns``. It represents
    the snapshot itself, so that snapshots with no members are preserved.
    """
    members_with_header = array_prepend(coalesce("members", array()), lit(None))
    return (
        pages_df.select(
            "*", posexplode(members_with_header).alias("member_no", "member")
        )
        .filter((col("member_no") == 0) | col("member.duns").isNotNull())
        .select(
            *[name for name in pages_df.columns if name != "members"],
            "member_no",
            "member.*",
        )
    )


def deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Keep the last entry per snapshot and member, plus one header row per snapshot."""
    return last_per_key(entries_df, ["global_duns", "ref_date", "duns"], ENTRY_ORDER)


def get_current_entries(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per current member of each family, plus one header row per family."""
    return deduplicate_entries(
        entries(filter_current_trees(get_tree_pages(staged_df, *columns)))
    ).drop(*ENTRY_ORDER)


def get_current_members(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``global_duns``, ``duns`` and ``columns`` for each current member of each family."""
    return (
        get_current_entries(staged_df, *columns)
        .filter(col("duns").isNotNull())
        .drop("ref_date")
    )
