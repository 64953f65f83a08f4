"""Current and historical corporate family membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from firmlake.feeds import FAMILY_TREE_FEED
from firmlake.operators.increments import split_by_time
from firmlake.operators.skew import salted_join
from firmlake.plans.families.trees import (
    ENTRY_ORDER,
    get_current_entries,
    filter_current_trees,
    entries,
    deduplicate_entries,
    get_tree_pages,
)
from firmlake.sources.lake import Lake


def merge_family_members(lake: Lake, staged_df: DataFrame) -> DataFrame:
    """Merge staged tree documents, which may arrive out of order, and return the stored members.

    A newer tree replaces its family's rows, and pages with the same date are combined. Each
    family's header row is also stored, so an older tree cannot repopulate a family whose newer
    tree has no members.
    """
    updates_df = entries(
        get_tree_pages(staged_df, "primary_name", "hierarchy_level", "parent_duns")
    )
    table = lake.keyed_table(
        "family_members_current",
        updates_df.schema,
        combine=lambda df: deduplicate_entries(filter_current_trees(df)),
    )
    table.merge(updates_df)
    return table.read().filter(col("duns").isNotNull())


def family_members_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    increments: int = 2,
    since: str | None = None,
) -> DataFrame:
    """Incrementally merge staged trees into a table of each family's current members.

    The backlog is split by load time into ``increments`` batches. A newer tree deletes members that
    have left, and a late-arriving older tree has no effect. Subsequent runs only need to merge data
    loaded ``since`` a given UTC time; the merge is idempotent, so overlapping ranges are safe.
    """
    lake = Lake(spark, data_dir, lake_dir)
    for batch_df in split_by_time(
        lake.staged(FAMILY_TREE_FEED), "load_timestamp", increments, since
    ):
        members_df = merge_family_members(lake, batch_df)
    return members_df.select(
        "global_duns",
        "duns",
        "ref_date",
        "primary_name",
        "hierarchy_level",
        "parent_duns",
    )


def family_member_changes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find companies that joined, left or changed level between consecutive family snapshots.

    Returns one row per family, later snapshot date and member, with the old and new levels and a
    ``change`` of ``joined``, ``left`` or ``moved``. A move requires a level in both snapshots.
    """
    pages_df = get_tree_pages(
        Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED), "hierarchy_level"
    )
    snapshot_keys = ["global_duns", "ref_date"]
    family_window = Window.partitionBy("global_duns").orderBy("ref_date")
    snapshots_df = (
        pages_df.select(snapshot_keys)
        .distinct()
        .withColumns(
            {
                "before": lag("ref_date").over(family_window),
                "after": lead("ref_date").over(family_window),
            }
        )
    )

    def build_date_pair(earlier_col: str, later_col: str) -> Column:
        return struct(col(earlier_col).alias("earlier"), col(later_col).alias("later"))

    def get_last_entry(date_col: str) -> Column:
        sort_key = when(col("ref_date") == col(date_col), struct(*ENTRY_ORDER))
        return max_by(struct("hierarchy_level"), sort_key)

    # Each entry is compared with both the previous and the next snapshot. A single aggregation
    # selects the last entry on each side.
    date_pairs = array(
        build_date_pair("before", "ref_date"), build_date_pair("ref_date", "after")
    )
    compared_df = (
        salted_join(
            entries(pages_df).filter(col("duns").isNotNull()),
            snapshots_df,
            snapshot_keys,
        )
        .select("*", inline(date_pairs))
        .dropna(subset=["earlier", "later"])
        .groupBy("global_duns", "earlier", "later", "duns")
        .agg(
            get_last_entry("earlier").alias("old"), get_last_entry("later").alias("new")
        )
    )
    old_level = col("old.hierarchy_level")
    new_level = col("new.hierarchy_level")
    change_type = (
        when(col("old").isNull(), "joined")
        .when(col("new").isNull(), "left")
        .when(old_level != new_level, "moved")
    )
    return compared_df.filter(change_type.isNotNull()).select(
        "global_duns",
        col("later").alias("ref_date"),
        "duns",
        col("earlier").alias("previous_ref_date"),
        change_type.alias("change"),
        old_level.alias("old_level"),
        new_level.alias("new_level"),
    )


def family_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarize each family's current size, depth, and country and industry coverage.

    Returns the member count, maximum stated level, distinct country and industry counts, and the
    country with the most members. Ties go to the country that sorts first.
    """
    staged_df = Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED)
    snapshot_keys = ["global_duns", "ref_date"]
    country = col("address_country")
    counts_df = (
        get_current_entries(staged_df, "hierarchy_level", "address_country", "sic_id")
        .groupingSets(
            [[*snapshot_keys, country], [*snapshot_keys, "sic_id"]],
            *snapshot_keys,
            country,
            "sic_id",
        )
        .agg(
            (grouping(country) == 0).alias("is_by_country"),
            count("duns").alias("size"),
            F.max("hierarchy_level").alias("max_level"),
        )
    )
    country_sort_key = when(country.isNotNull(), struct(-col("size"), country))
    return counts_df.groupBy(*snapshot_keys).agg(
        F.sum(when(col("is_by_country"), col("size"))).alias("members"),
        F.max("max_level").alias("max_level"),
        count(country).alias("countries"),
        count("sic_id").alias("industries"),
        min_by(country, country_sort_key).alias("main_country"),
    )
