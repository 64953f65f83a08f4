"""Hierarchy traversal of each family's current tree, using parent links, not stated levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from firmlake.feeds import FAMILY_TREE_FEED
from firmlake.operators.ancestry import find_ancestors, with_roots
from firmlake.plans.families.trees import get_current_members
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake


def _get_parent_edges(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Return member-to-parent edges, one graph per family. The global ultimate's parent is null."""
    is_global_ultimate = col("duns") == col("global_duns")
    return materialize(
        get_current_members(staged_df, "parent_duns", *columns).select(
            col("global_duns").alias("graph"),
            col("duns").alias("node"),
            when(~is_global_ultimate, col("parent_duns")).alias("parent"),
            *columns,
        )
    )


def family_ancestor_closure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a bridge table linking each current member to all of its ancestors in the family.

    Join facts to this table to roll them up to any level. ``distance`` is 1 for the direct parent.
    """
    edges_df = _get_parent_edges(
        Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED)
    )
    return find_ancestors(edges_df, ["graph"]).toDF(
        "global_duns", "duns", "ancestor_duns", "distance"
    )


def family_level_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute hierarchy levels from parent links and flag mismatches and detached branches.

    The global ultimate is level 1. ``status`` is ``detached`` if a member's parent chain does not
    reach it. Otherwise it is ``unstated``, ``wrong_level`` or ``ok``, based on the stated level.
    """
    edges_df = _get_parent_edges(
        Lake(spark, data_dir, lake_dir).staged(FAMILY_TREE_FEED), "hierarchy_level"
    )
    stated_level = col("hierarchy_level")
    computed_level = when(col("root") == col("graph"), col("hops") + 1)
    status = (
        when(computed_level.isNull(), "detached")
        .when(stated_level.isNull(), "unstated")
        .when(stated_level != computed_level, "wrong_level")
        .otherwise("ok")
    )
    return with_roots(edges_df, ["graph"]).select(
        col("graph").alias("global_duns"),
        col("node").alias("duns"),
        stated_level.alias("stated_level"),
        computed_level.alias("computed_level"),
        status.alias("status"),
    )
