"""Industry codes of current companies across classification schemes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    count_distinct,
    explode,
    get,
    min_by,
    posexplode,
    struct,
    when,
)

from firmlake.feeds import COMPANY_FEED, INDUSTRY_CODES
from firmlake.functions.paths import zip_paths
from firmlake.plans.companies.documents import get_current_companies
from firmlake.sources.lake import Lake


def _extract_industry_codes(*columns: str) -> Column:
    """Return a document's industry codes with a non-null scheme and value, in array order."""
    codes = zip_paths(
        INDUSTRY_CODES.only("type_dnb_code", "code", *columns).element_paths
    )
    return F.filter(
        codes, lambda entry: entry.type_dnb_code.isNotNull() & entry.code.isNotNull()
    )


def leading_industry_codes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Select each company's primary industry code per scheme.

    Codes are ranked by ascending priority (nulls last), then by array position. The result joins
    to companies without fan-out within a scheme. ``scheme_codes`` counts the company's distinct
    codes in the scheme.
    """
    staged = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    sort_key = struct(col("held.priority").isNull(), "held.priority", "position")
    return (
        get_current_companies(
            staged, codes=_extract_industry_codes("description", "priority")
        )
        .select("duns", posexplode("codes").alias("position", "held"))
        .groupBy("duns", "held.type_dnb_code")
        .agg(
            min_by("held", sort_key).alias("leading"),
            count_distinct("held.code").alias("scheme_codes"),
        )
        .select("duns", "leading.*", "scheme_codes")
    )


def industry_crosswalk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map each code to its most frequently co-occurring code in every other scheme.

    Codes are paired only within a document, and each distinct code set is expanded only once.
    ``companies`` counts companies with both codes, ``candidates`` counts those with the source code
    and any code in the target scheme, and ``share`` is their ratio.
    """
    staged = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    sorted_codes = array_sort(array_distinct(_extract_industry_codes()))
    code_set_counts = (
        get_current_companies(staged, codes=sorted_codes).groupBy("codes").count()
    )

    # Count a company only at its first code in each scheme to avoid double counting.
    previous_code = get("codes", col("position") - 1)
    is_first_in_scheme = ~previous_code.type_dnb_code.eqNullSafe(
        col("target.type_dnb_code")
    )
    pairs = (
        code_set_counts.select("*", posexplode("codes").alias("position", "target"))
        .withColumn("first_holders", when(is_first_in_scheme, col("count")))
        .select("count", "first_holders", "target", explode("codes").alias("source"))
        .filter(col("source.type_dnb_code") != col("target.type_dnb_code"))
        .groupBy(
            col("source.type_dnb_code").alias("from_scheme"),
            col("source.code").alias("from_code"),
            col("target.type_dnb_code").alias("to_scheme"),
            col("target.code").alias("to_code"),
        )
        .agg(
            F.sum("count").alias("holders"),
            F.sum("first_holders").alias("first_holders"),
        )
    )
    return (
        pairs.groupBy("from_scheme", "from_code", "to_scheme")
        .agg(
            min_by("to_code", struct(-col("holders"), "to_code")).alias("to_code"),
            F.max("holders").alias("companies"),
            F.sum("first_holders").alias("candidates"),
        )
        .withColumn("share", col("companies") / col("candidates"))
    )
