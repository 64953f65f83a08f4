"""Column profiling, date parsing and referential integrity checks for valid documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from firmlake.feeds import COMPANY_FEED, COMPANY_DATA, FAMILY_TREE_FEED
from firmlake.functions.dates import (
    parse_compact_date,
    date_precision,
    parse_partial_date,
)
from firmlake.plans.companies.documents import company_rows
from firmlake.plans.families.trees import entries, get_tree_pages
from firmlake.sources.lake import Lake


def company_column_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile each company table column per date to detect columns that become empty or constant.

    Returns exact counts of rows, nulls, blanks and distinct values, and the most frequent value.
    """
    columns = list(COMPANY_DATA.columns)
    value, count = col("value"), col("count")

    def count_when(condition: Column) -> Column:
        return when(condition, count).otherwise(0)

    return (
        company_rows(Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED), *columns)
        .select("ref_date", *[col(name).cast("string") for name in columns])
        .unpivot("ref_date", columns, "column_name", "value")
        .groupBy("ref_date", "column_name", "value")
        .count()
        .groupBy("ref_date", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count_when(value.isNull())).alias("null_count"),
            F.sum(count_when(trim(value) == "")).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
            F.max(count_when(value.isNotNull())).alias("top_count"),
        )
    )


def company_date_typing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse the date strings of valid company documents, flagging partial and invalid dates.

    ``date_precision`` indicates whether the incorporation date has day, month or year precision, or
    is missing or invalid. Partial dates resolve to the first day of the month or year.
    """
    incorporated_date = col("incorporated_date")
    staged = Lake(spark, data_dir, lake_dir).staged(COMPANY_FEED)
    return company_rows(staged, "incorporated_date").select(
        "staged_id",
        "duns",
        parse_compact_date(col("ref_date")).alias("ref_day"),
        parse_partial_date(incorporated_date).alias("incorporated_on"),
        date_precision(incorporated_date).alias("date_precision"),
    )


def warehouse_integrity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List DUNS numbers that appear in one warehouse table but are missing from a related table.

    A single aggregation counts each number's occurrences by role, avoiding four anti joins.
    Returns one row per failed check and DUNS number, with the count of offending rows.
    """
    lake = Lake(spark, data_dir, lake_dir)
    company_duns = company_rows(lake.staged(COMPANY_FEED)).select(
        "duns", lit(True).alias("company")
    )
    tree_duns = entries(get_tree_pages(lake.staged(FAMILY_TREE_FEED))).select(
        coalesce("duns", "global_duns").alias("duns"),
        col("duns").isNull().alias("root"),
        col("duns").isNotNull().alias("member"),
        (col("duns") == col("global_duns")).alias("own_member"),
    )
    roles = company_duns.unionByName(tree_duns, allowMissingColumns=True)
    role_counts = roles.groupBy("duns").agg(
        *[count_if(role).alias(role) for role in roles.columns[1:]]
    )
    checks = {
        "member_without_company": ("member", "company"),
        "company_without_family": ("company", "member"),
        "root_without_company": ("root", "company"),
        "root_not_member": ("root", "own_member"),
    }
    violation_counts = [
        when(col(required_role) == 0, col(role)).alias(check)
        for check, (role, required_role) in checks.items()
    ]
    return (
        role_counts.select("duns", *violation_counts)
        .unpivot("duns", list(checks), "check_name", "offending_rows")
        .filter(col("offending_rows") > 0)
        .select("check_name", "duns", "offending_rows")
    )
