"""Audit of DUNS numbers that are not nine digits.

Keys are matched exactly, so each malformed number is treated as a separate company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    lpad,
    translate,
    when,
)

from firmlake.feeds import COMPANY_FEED, FAMILY_TREE_FEED
from firmlake.sources.lake import Lake

DUNS_LENGTH = 9


def _count_duns_occurrences(lake: Lake) -> DataFrame:
    """Count occurrences of each staged DUNS number per feed, including invalid documents."""
    company_duns = lake.staged(COMPANY_FEED).select(
        "raw_data.duns", lit(True).alias("is_company")
    )
    members = coalesce("raw_data.familyTreeMembers.duns", array())
    tree_duns = lake.staged(FAMILY_TREE_FEED).select(
        explode(array_append(members, col("raw_data.globalUltimateDuns"))), lit(False)
    )
    return (
        company_duns.union(tree_duns)
        .dropna()
        .groupBy("duns")
        .agg(
            count_if("is_company").alias("company_documents"),
            count_if(~col("is_company")).alias("tree_entries"),
        )
    )


def company_number_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List malformed DUNS numbers in both feeds, with their likely corrections.

    ``problem`` is placeholder (all zeros), separators (spaces or hyphens), lost_zeros (too few
    digits) or unreadable. Rows with separators or lost_zeros have a ``repaired_duns``, and
    ``repaired_documents`` counts the company documents already staged under that number.
    """
    digits = translate("duns", " -", "")
    problem = (
        when(digits.rlike(r"\A0*\z"), "placeholder")
        .when(~digits.rlike(rf"\A[0-9]{{1,{DUNS_LENGTH}}}\z"), "unreadable")
        .when(length(digits) < DUNS_LENGTH, "lost_zeros")
        .when(digits != col("duns"), "separators")
    )
    is_repairable = col("problem").isin("lost_zeros", "separators")
    normalized_duns_window = Window.partitionBy(coalesce("repaired_duns", "duns"))
    well_formed_count = when(
        col("problem").isNull(), col("company_documents")
    ).otherwise(0)
    return (
        _count_duns_occurrences(Lake(spark, data_dir, lake_dir))
        .withColumn("problem", problem)
        .withColumn(
            "repaired_duns", when(is_repairable, lpad(digits, DUNS_LENGTH, "0"))
        )
        .withColumn(
            "repaired_documents", F.max(well_formed_count).over(normalized_duns_window)
        )
        .dropna(subset="problem")
    )
