"""Detect likely duplicate companies recorded under different DUNS numbers.

Two current companies are candidates if they have the same country and postal code and the edit
distance between their names is at most ``max_edits``. Names are normalized by removing spaces,
periods and commas and lowercasing ASCII letters.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, translate

from firmlake.feeds import COMPANY_FEED
from firmlake.operators.components import connected_components, with_component_sizes
from firmlake.operators.similarity import build_similarity_edges, find_similar_pairs
from firmlake.plans.companies.documents import get_current_companies
from firmlake.sources.lake import Lake

_LOCATION_KEYS = ["country", "postal_code"]


def _get_normalized_names(lake: Lake) -> DataFrame:
    columns = ["primary_name", "primary_address_country", "postal_code"]
    names = get_current_companies(lake.staged(COMPANY_FEED), *columns).select(
        "duns",
        col("primary_address_country").alias("country"),
        "postal_code",
        translate("primary_name", ascii_uppercase + " .,", ascii_lowercase).alias(
            "plain_name"
        ),
    )
    return names.filter(col("plain_name") != "")


def duplicate_company_candidates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Find all pairs of current companies with similar names and the same country and postal code.

    Returns each pair once, with its location and the edit distance between the names (``edits``).
    """
    names = _get_normalized_names(Lake(spark, data_dir, lake_dir))
    return find_similar_pairs(names, _LOCATION_KEYS, "duns", "plain_name", max_edits)


def duplicate_company_clusters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, max_edits: int = 2
) -> DataFrame:
    """Cluster likely duplicates so that each company is reviewed or merged only once.

    A cluster is a connected component of the candidate pairs. Returns one row per clustered
    company, with the cluster's lowest DUNS number and its size.
    """
    names = _get_normalized_names(Lake(spark, data_dir, lake_dir))
    components = connected_components(
        build_similarity_edges(names, _LOCATION_KEYS, "duns", "plain_name", max_edits)
    )
    return with_component_sizes(components).toDF(
        "duns", "cluster_duns", "cluster_companies"
    )
