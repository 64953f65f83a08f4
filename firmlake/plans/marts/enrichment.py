"""Cross-feed joins that enrich companies with family data and members with company records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.operators.as_of import as_of_join
from firmlake.operators.skew import measure_key_skew, salted_join
from firmlake.parallel import parallel_map
from firmlake.plans.companies.documents import (
    get_current_companies,
    get_daily_companies,
)
from firmlake.plans.families.trees import get_current_members, entries, get_tree_pages
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake


def company_family_enrichment(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Publish one row per current company and family, with its level, parent and global ultimate.

    A company with no family gets a single row with null family columns.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    companies_df, members_df = parallel_map(
        spark,
        materialize,
        [
            get_current_companies(lake.staged(COMPANY_FEED), "primary_name"),
            get_current_members(
                lake.staged(FAMILY_TREE_FEED), "hierarchy_level", "parent_duns"
            ),
        ],
    )
    name_cols_by_key = {
        "duns": "primary_name",
        "parent_duns": "parent_name",
        "global_duns": "global_name",
    }
    skew_stats = parallel_map(
        spark,
        lambda join_key: measure_key_skew(members_df, [join_key]),
        name_cols_by_key,
    )
    joined_df = members_df
    for (join_key, name_col), key_skew in zip(name_cols_by_key.items(), skew_stats):
        join_type = "inner" if join_key == "duns" else "left"
        joined_df = salted_join(
            joined_df,
            companies_df.toDF(join_key, name_col),
            [join_key],
            join_type,
            key_skew,
        )

    unaffiliated_df = companies_df.join(
        members_df.select("duns").distinct(), "duns", "left_anti"
    )
    enriched_df = joined_df.unionByName(
        unaffiliated_df, allowMissingColumns=True
    ).select(
        "duns",
        "primary_name",
        "global_duns",
        "global_name",
        "hierarchy_level",
        "parent_duns",
        "parent_name",
    )
    return lake.publish("company_family_enrichment", enriched_df)


def members_as_of_company(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each member of every tree to its company record as of the tree's date.

    Uses the latest valid document dated on or before the tree for point-in-time correctness. The
    company columns are null if no such document exists.
    """
    lake = Lake(spark, data_dir, lake_dir)
    members_df = (
        entries(get_tree_pages(lake.staged(FAMILY_TREE_FEED)))
        .filter(col("duns").isNotNull())
        .selectExpr(
            "staged_id AS tree_staged_id",
            "member_no",
            "global_duns",
            "ref_date",
            "duns",
        )
    )
    company_history_df = get_daily_companies(
        lake.staged(COMPANY_FEED), "registered_name"
    ).select(
        "duns",
        "ref_date",
        col("staged_id").alias("company_staged_id"),
        col("ref_date").alias("company_ref_date"),
        "registered_name",
    )
    return as_of_join(members_df, company_history_df, "duns", "ref_date")
