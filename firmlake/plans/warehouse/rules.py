"""Validation and flattening driven by rule tables, which are compiled into column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from firmlake.feeds import FEEDS, Feed
from firmlake.functions.paths import quoted
from firmlake.operators.flatten import flatten
from firmlake.operators.union import union_all
from firmlake.operators.validation import has_all_paths, filter_valid_documents
from firmlake.parallel import parallel_map
from firmlake.sources.lake import Lake
from firmlake.sources.rules import (
    STANDARD_RULES,
    WHITELIST_RULES,
    WhitelistedTable,
    read_mandatory_paths,
    get_rule_set_paths,
    read_rule_table,
    build_feeds,
    build_whitelisted_tables,
)


def rule_driven_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the documents each rule set would accept and quarantine per feed and date, in one pass.

    Use this to assess the impact of a stricter or looser rule set before adopting it. A path that
    no document can have rejects every document; a set with no rules for a feed accepts all of them.
    """
    lake = Lake(spark, data_dir, lake_dir)
    rule_sets = read_mandatory_paths(lake)
    paths_by_feed = {
        feed.name: [
            path for paths in rule_sets.values() for path in paths.get(feed.name, ())
        ]
        for feed in FEEDS
    }

    def count_valid_documents(staged_df: DataFrame, feed: Feed) -> DataFrame:
        valid_counts = [
            struct(
                lit(rule_set),
                count_if(has_all_paths(staged_df, paths.get(feed.name, ()))),
            )
            for rule_set, paths in rule_sets.items()
        ]
        counts_by_rule_set = array(*valid_counts).cast(
            "array<struct<rule_set:string,valid:bigint>>"
        )
        aggregates = count("*").alias("documents"), counts_by_rule_set.alias("accepted")
        return staged_df.groupBy("ref_date").agg(*aggregates)

    return (
        lake.across_feeds(count_valid_documents, build_feeds(paths_by_feed))
        .select("*", inline("accepted"))
        .select(
            "rule_set",
            "feed",
            "ref_date",
            "valid",
            (col("documents") - col("valid")).alias("quarantined"),
        )
    )


def rule_driven_flatten(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    shards: int | None = None,
    rule_set: str = STANDARD_RULES,
) -> DataFrame:
    """Write the tables defined by the whitelist and profile each written column.

    Tables are built from the documents that pass ``rule_set``. Returns one row per whitelist rule
    with its column's row, non-null and distinct counts, and its min and max compared as strings.
    """
    lake = Lake(spark, data_dir, lake_dir, shards)
    tables = build_whitelisted_tables(lake)
    feeds = build_feeds(get_rule_set_paths(lake, rule_set), tables)
    valid_by_feed = {
        feed.name: filter_valid_documents(lake.staged(feed), feed) for feed in feeds
    }
    empty_df = valid_by_feed[FEEDS[0].name].limit(0)

    def publish_and_unpivot(entry: WhitelistedTable) -> DataFrame:
        flat_df = flatten(
            valid_by_feed.get(entry.feed, empty_df),
            entry.table,
            keep=["load_timestamp"],
        )
        published_df = lake.publish(f"whitelist/{entry.table.name}", flat_df)
        string_values = array(
            *[expr(f"string({quoted(name)})") for name in entry.table.columns]
        )
        values_df = published_df.select(
            posexplode(string_values).alias("position", "value")
        )
        return values_df.select(
            get(lit(entry.rule_ids), "position").alias("rule_id"), "value"
        )

    empty_values_df = spark.range(0).select(
        col("id").alias("rule_id"), lit("").alias("value")
    )
    profiles_df = (
        union_all([empty_values_df, *parallel_map(spark, publish_and_unpivot, tables)])
        .groupBy("rule_id", "value")
        .count()
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNotNull(), col("count"))).alias("non_null_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    rules_df = read_rule_table(lake, WHITELIST_RULES).select(
        "rule_id", "target_table", "column_alias"
    )
    return rules_df.join(profiles_df, "rule_id", "left").fillna(0)
