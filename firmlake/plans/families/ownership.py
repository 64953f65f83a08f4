"""Transitive relationships between families through acquisitions and shared members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, max_by, when

from firmlake.feeds import FAMILY_TREE_FEED
from firmlake.operators.ancestry import with_roots
from firmlake.operators.components import connected_components, with_component_sizes
from firmlake.operators.skew import salted_join
from firmlake.plans.families.trees import filter_current_trees, entries, get_tree_pages
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake


def _get_family_companies(staged_df: DataFrame) -> DataFrame:
    """Return every ``company`` in each current tree, including the global ultimate.

    The result may contain duplicates.
    """
    return entries(filter_current_trees(get_tree_pages(staged_df))).select(
        "global_duns", "ref_date", coalesce("duns", "global_duns").alias("company")
    )


def _get_ownership_edges(memberships_df: DataFrame) -> DataFrame:
    """Return each family as a ``node``, with its owning family as ``parent``."""
    is_global_ultimate = col("company") == col("global_duns")
    ownership_date = when(col("holder").isNotNull(), col("ref_date"))
    return (
        memberships_df.groupBy(col("company").alias("node"), "ref_date")
        .agg(
            bool_or(is_global_ultimate).alias("is_family"),
            F.min(when(~is_global_ultimate, col("global_duns"))).alias("holder"),
        )
        .groupBy("node")
        .agg(
            bool_or("is_family").alias("is_family"),
            max_by("holder", ownership_date).alias("parent"),
        )
        .filter("is_family")
        .drop("is_family")
    )


def ultimate_owner_resolution(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resolve each family's ultimate owner by traversing the ownership chain.

    A family is owned by another family that lists its global ultimate as a member. If several do,
    the one with the latest tree is chosen, with ties broken by lowest DUNS. A family with no owner
    is its own ultimate owner, and a chain that leads into a cycle has no ultimate owner.
    """
    families_df = materialize(
        _get_ownership_edges(
            _get_family_companies(
                Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED)
            )
        )
    )
    owned_df = families_df.filter("parent IS NOT NULL")
    independent_df = families_df.filter("parent IS NULL")
    # Limit the traversal to the few families involved in an acquisition.
    owners_df = owned_df.select(col("parent").alias("node")).distinct()
    acquisitions_df = owned_df.unionByName(
        independent_df.join(owners_df, "node", "left_semi")
    )
    resolved_df = with_roots(materialize(acquisitions_df))
    return (
        resolved_df.filter("parent IS NOT NULL")
        .select("node", "parent", "root", "hops")
        .unionByName(independent_df.withColumns({"root": col("node"), "hops": lit(0)}))
        .toDF("global_duns", "owner_duns", "top_duns", "hops")
    )


def linked_family_groups(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Group families that share companies into connected components, labeled by lowest family DUNS.

    A shared company links each of its families to the one with the lowest DUNS, not pairwise.
    """
    memberships_df = _get_family_companies(
        Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED)
    )
    memberships_df = materialize(
        memberships_df.selectExpr("global_duns AS node", "company").distinct()
    )
    shared_companies_df = (
        memberships_df.groupBy("company")
        .agg(F.min("node").alias("neighbor"), count("*").alias("families"))
        .filter("families > 1")
    )
    edges_df = salted_join(memberships_df, shared_companies_df, ["company"]).select(
        "node", "neighbor"
    )
    families_df = memberships_df.filter("node = company")
    return families_df.join(
        with_component_sizes(connected_components(edges_df)), "node", "left"
    ).select(
        col("node").alias("global_duns"),
        coalesce("least", "node").alias("group_duns"),
        coalesce("size", lit(1)).alias("group_families"),
    )
